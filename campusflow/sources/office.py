"""Spark readers for landed Office files: listing, workbook audit and decode, Word tables.

Input is a table of landed files ``path, modified, length, content``, as :func:`read_landed`
makes it from a folder.  Decoding runs on the executors through
``mapInArrow``: each task decodes the files of its partition, one file per input row,
and emits plain rows, so Spark partitions and shuffles everything after it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import file_name, folder_of
from campusflow.operators.common import snapshot
from campusflow.session import file_uri

# Output rows per Arrow batch a decoding task hands back to Spark.
DECODE_BATCH_ROWS = 4096

WORKBOOK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("kind", pa.string()),
        ("status", pa.string()),
        ("sheet", pa.string()),
        ("n_rows", pa.int64()),
        ("row_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
    ]
)
WORKBOOK_DDL = (
    "path string, kind string, status string, sheet string, n_rows bigint, row_no bigint, "
    "header array<string>, cells array<string>"
)
DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc", pa.string()),
        ("kind", pa.string()),
        ("table_no", pa.int32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)
DOCUMENT_DDL = "doc string, kind string, table_no int, row_no int, cells array<string>"


LISTING = "path string, is_folder boolean, modified timestamp, length bigint"
# Bytes of file contents that a reading task hands over at a time; a larger file goes alone.
READ_BYTES = 16 << 20


def list_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``path, modified, length``, paths relative to it.

    Names that begin with '_' or '.' and files without content are listed too, which Spark's
    own file sources skip.  Executors list the folders, one level of subfolders at a time.
    """
    root = file_uri(spark, folder)

    def children(batches):
        from pyarrow import fs as pafs

        system, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for parent in batch.column("path").to_pylist():
                found = system.get_file_info(pafs.FileSelector(f"{base}/{parent}".rstrip("/")))
                paths = [f"{parent}/{item.base_name}".lstrip("/") for item in found]
                columns = [
                    pa.array(paths, pa.string()),
                    pa.array([item.type == pafs.FileType.Directory for item in found], pa.bool_()),
                    pa.array([item.mtime for item in found], pa.timestamp("us", "UTC")),
                    pa.array([item.size for item in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "is_folder", "modified", "length"])

    folders, files = spark.range(1).select(F.lit("").alias("path")), []
    while not folders.isEmpty():
        level = snapshot(folders.repartition("path").mapInArrow(children, LISTING), "listing")
        files.append(level.where("NOT is_folder").drop("is_folder"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.union, files)


def with_contents(listing: DataFrame, folder: str) -> DataFrame:
    """``listing`` of ``folder`` with each file's ``content``, read on the executors when used.

    The content of a file that cannot be opened, as it was removed or is locked, is null.
    """
    root = file_uri(listing.sparkSession, folder)

    def read(batches):
        from pyarrow import fs as pafs

        system, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            first, size, contents = 0, 0, []
            for at, path in enumerate(batch.column("path").to_pylist(), start=1):
                try:
                    with system.open_input_stream(f"{base}/{path}") as file:
                        contents.append(file.read())
                except OSError:
                    contents.append(None)
                size += len(contents[-1] or b"")
                if size >= READ_BYTES or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(first, at - first).columns, pa.array(contents, pa.binary())], [*batch.schema.names, "content"]
                    )
                    first, size, contents = at, 0, []

    plain = listing.select("path", "modified", "length")
    return plain.mapInArrow(read, "path string, modified timestamp, length bigint, content binary")


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``path, modified, length, content``, paths relative to it."""
    return with_contents(list_landed(spark, folder), folder)


def missing_files(expected: DataFrame, files: DataFrame) -> DataFrame:
    """``path, status='missing'`` for expected paths that did not land."""
    return expected.select("path").join(files.select("path"), "path", "left_anti").withColumn("status", F.lit("missing"))


def ends_with(path: Column, ext: str) -> Column:
    """Case-sensitive test that a path's name ends in '.' + ext."""
    return path.endswith("." + ext)


def list_files(files: DataFrame, folder: str | None = None, ext: str = "xlsx") -> DataFrame:
    """Files directly in ``folder`` (every folder when None) whose name ends in '.' + ext.

    Names beginning with '_' or '~' are listed; zero-byte files too.  Listing
    '.docx' files that match nothing fails, as a timetable job must have input.
    """
    out = files.where(ends_with(F.col("path"), ext))
    if folder is not None:
        out = out.where(folder_of(F.col("path")) == F.lit(folder.rstrip("/")))
    out = out.select("path", file_name(F.col("path")).alias("name"), "length", "modified")
    if ext == "docx" and out.limit(1).count() == 0:
        raise FileNotFoundError(f"no .docx files in {folder if folder is not None else 'any folder'}")
    return out


def _workbook_decoder(wanted: list[str] | None):
    """A mapInArrow function decoding workbooks; ``wanted`` sheet names or None for the first."""
    wanted_set = None if wanted is None else set(wanted)

    def decode(batches):
        from campusflow.sources.ooxml import read_workbook

        out = {name: [] for name in WORKBOOK_SCHEMA.names}

        def emit(**row):
            for name in WORKBOOK_SCHEMA.names:
                out[name].append(row.get(name))

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=WORKBOOK_SCHEMA)
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                status, sheets = read_workbook(content or b"", wanted_set)
                first_rows = len(sheets[0][2]) if (wanted_set is None and sheets) else None
                emit(path=path, kind="file", status=status, n_rows=first_rows if status == "loaded" else None)
                for sheet, header, rows in sheets:
                    emit(path=path, kind="sheet", status=status, sheet=sheet, n_rows=len(rows), header=header)
                    if wanted_set is None and status != "loaded":
                        continue
                    for i, cells in enumerate(rows, start=1):
                        emit(path=path, kind="row", status=status, sheet=sheet, row_no=i, header=header, cells=cells)
                        if len(out["path"]) >= DECODE_BATCH_ROWS:
                            yield flush()
                if len(out["path"]) >= DECODE_BATCH_ROWS:
                    yield flush()
        if out["path"]:
            yield flush()

    return decode


def decode_workbooks(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Decode workbooks into ``kind`` = 'file' (audit), 'sheet' (sheets read) and 'row' rows.

    With ``sheets`` None the first sheet is read, and rows are emitted only for files
    whose status is 'loaded'.  With a list of names, those sheets are read wherever
    they exist.
    """
    return files.select("path", "content").mapInArrow(_workbook_decoder(sheets), WORKBOOK_DDL)


def workbook_audit(decoded: DataFrame) -> DataFrame:
    """``path, status, n_rows``: one status per workbook (n_rows only when loaded)."""
    return decoded.where(F.col("kind") == "file").select("path", "status", "n_rows")


def day_sheet_audit(decoded: DataFrame) -> DataFrame:
    """``path, status, n_rows`` of workbooks read by sheet name; ``n_rows`` counts the rows of all sheets read."""
    status = F.max(F.when(F.col("kind") == "file", F.col("status"))).alias("status")
    n_rows = F.sum(F.when(F.col("kind") == "sheet", F.col("n_rows"))).alias("n_rows")
    return decoded.where(F.col("kind").isin("file", "sheet")).groupBy("path").agg(status, n_rows)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """``path, sheet, row_no, header, cells`` of the decoded sheets."""
    return decoded.where(F.col("kind") == "row").select("path", "sheet", "row_no", "header", "cells")


def day_span(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end`` inclusive."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def sheet_names(days: list[dt.date]) -> list[str]:
    """Sheet names 'MM.DD' of the given days."""
    return sorted({d.strftime("%m.%d") for d in days})


def days_of_sheet(sheet: Column, days: list[dt.date]) -> Column:
    """Requested days whose 'MM.DD' name is ``sheet`` (an array, usually of one day)."""
    named: dict[str, list[dt.date]] = {}
    for day in days:
        named.setdefault(day.strftime("%m.%d"), []).append(day)
    pairs = [item for name, own in named.items() for item in (F.lit(name), F.array(*map(F.lit, own)))]
    return F.try_element_at(F.create_map(*pairs), sheet)


def dated_rows(decoded: DataFrame, days: list[dt.date]) -> DataFrame:
    """``path, day, row_no, cells, location`` of the day sheets read by :func:`decode_workbooks`."""
    rows = workbook_rows(decoded)
    return rows.select(
        "path",
        F.explode(days_of_sheet(F.col("sheet"), days)).alias("day"),
        "row_no",
        "cells",
        F.get(F.col("cells"), 6).alias("location"),
    )


def dated_status(files: DataFrame, decoded: DataFrame, days: list[dt.date]) -> DataFrame:
    """``path, day, read_ok, n_rows`` for every file and requested day."""
    sheets = decoded.where(F.col("kind") == "sheet").select(
        "path", F.explode(days_of_sheet(F.col("sheet"), days)).alias("day"), "n_rows"
    )
    arr = F.array(*[F.lit(d) for d in days])
    pairs = files.select("path", F.explode(arr).alias("day"))
    found = sheets.groupBy("path", "day").agg(F.sum("n_rows").alias("n_rows"))
    return pairs.join(found, ["path", "day"], "left").select(
        "path", "day", F.col("n_rows").isNotNull().alias("read_ok"), F.col("n_rows").cast("long").alias("n_rows")
    )


def _document_decoder():
    def decode(batches):
        from campusflow.sources.ooxml import read_document_tables

        out = {name: [] for name in DOCUMENT_SCHEMA.names}

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=DOCUMENT_SCHEMA)
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            for doc, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                tables = read_document_tables(content or b"")
                for name, value in (("doc", doc), ("kind", "unreadable" if tables is None else "file")):
                    out[name].append(value)
                for name in ("table_no", "row_no", "cells"):
                    out[name].append(None)
                for t, rows in enumerate(tables or [], start=1):
                    for r, cells in enumerate(rows, start=1):
                        out["doc"].append(doc)
                        out["kind"].append("row")
                        out["table_no"].append(t)
                        out["row_no"].append(r)
                        out["cells"].append([c.strip() for c in cells])
                        if len(out["doc"]) >= DECODE_BATCH_ROWS:
                            yield flush()
        if out["doc"]:
            yield flush()

    return decode


def decode_documents(files: DataFrame) -> DataFrame:
    """Decode Word documents: 'row' rows of top-level tables and one 'file' or 'unreadable' row each."""
    return files.select("path", "content").mapInArrow(_document_decoder(), DOCUMENT_DDL)


def document_rows(decoded: DataFrame) -> DataFrame:
    """``doc, table_no, row_no, cells`` with stripped cell texts."""
    return decoded.where(F.col("kind") == "row").select("doc", "table_no", "row_no", "cells")


def unreadable_documents(decoded: DataFrame) -> DataFrame:
    """``doc, reason='unreadable', detail`` for documents that could not be opened."""
    return decoded.where(F.col("kind") == "unreadable").select(
        "doc", F.lit("unreadable").alias("reason"), F.lit(None).cast("string").alias("detail")
    )


def file_status(listing: DataFrame, workbooks: DataFrame, documents: DataFrame, expected: DataFrame) -> DataFrame:
    """``path, length, status, n_rows`` of every listed file and every expected path that is not there.

    ``workbooks`` and ``documents`` are the decoded '.xlsx' and '.docx' files.  Other files
    are 'ignored'.
    """
    rows = F.count(F.when(F.col("kind") == "row", 1)).alias("n_rows")
    opened = documents.groupBy(F.col("doc").alias("path")).agg(F.bool_or(F.col("kind") == "unreadable").alias("_bad"), rows)
    tables = opened.select("path", F.when(F.col("_bad"), "unreadable").otherwise("loaded").alias("status"), F.when(~F.col("_bad"), F.col("n_rows")).alias("n_rows"))
    known = listing.select("path", "length").join(workbook_audit(workbooks).unionByName(tables), "path", "left")
    known = known.withColumn("status", F.coalesce("status", F.lit("ignored")))
    absent = missing_files(expected.select("path").distinct(), listing)
    return known.unionByName(absent, allowMissingColumns=True).select("path", "length", "status", "n_rows")
