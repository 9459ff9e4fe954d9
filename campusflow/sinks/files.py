"""Writers: partitioned tables, per-key text files, the comment CSV and named binary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import replies_json
from campusflow.operators.common import snapshot
from campusflow.session import file_uri


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun, or a restart after a stop, replace the
    partitions it writes instead of adding duplicate rows.
    """
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_text_per_key(df: DataFrame, path: str, key: str, order: str, line: str) -> None:
    """One UTF-8 text file per ``key`` value (folder ``<key>=<value>``), lines in ``order``."""
    (
        df.select(key, order, line)
        .repartition(key)
        .sortWithinPartitions(key, order)
        .select(key, line)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .text(path)
    )


# CSV options that keep text exactly: quotes doubled, no trimming, empty strings kept
# empty, and '\n' line ends so that newlines inside values are not rewritten.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

COMMENT_CSV_HEADER = ["用户", "评论内容", "点赞数", "时间", "子评论数", "子评论"]


COMMENT_RECORD = "user string, content string, like_count bigint, time string, reply_count int, replies_json string, oid bigint"


def write_comments_csv(threads: DataFrame, path: str) -> None:
    """Write the comment export to ``path``, replacing an earlier one: folder ``oid=<id>`` holds a video's files.

    Files are UTF-8 with a byte-order mark, so that spreadsheets open them, and each begins
    with the header.  Records follow page and position.  A video of very many pages is cut
    into several files between two pages, in the order of their names.
    """
    names = ["\ufeff" + COMMENT_CSV_HEADER[0], *COMMENT_CSV_HEADER[1:]]
    values = ["user", "content", "like_count", "time", "reply_count", "replies_json"]
    # Stored first, as cutting into ranges reads the rows twice.
    records = snapshot(threads.withColumn("replies_json", replies_json(F.col("sub_comments"))).select("oid", "page", "pos", *values), "records")
    ordered = records.repartitionByRange("oid", "page").sortWithinPartitions("oid", "page", "pos")
    named = ordered.select("oid", *[F.col(value).alias(name) for value, name in zip(values, names)])
    writer = named.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("oid")
    writer.options(**CSV_OPTIONS).csv(path)


def read_comments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export by :func:`write_comments_csv`, with the ``oid`` of their video."""
    options = {**CSV_OPTIONS, "multiLine": "true"}
    records = spark.read.schema(COMMENT_RECORD).options(**options).csv(path)
    # No field is ever null, but CSV cannot tell an empty text from a missing one.
    return records.na.fill("").select("oid", *[name for name in records.columns if name != "oid"])


def write_named_files(df: DataFrame, folder: str, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Write each row's ``content`` bytes to ``<folder>/<name>`` from the executors.

    A name may hold folders, which are made where missing.

    Uses Arrow's file systems, so ``folder`` may be local, HDFS or object storage.  Without
    a scheme it is a folder of the cluster's default file system.
    Rewriting a file of the same name replaces it, so a retried task is harmless.
    Returns a DataFrame of ``name, bytes`` that performs the writes when evaluated.
    """
    import posixpath

    import pyarrow as pa

    schema = "name string, bytes long"
    base = file_uri(df.sparkSession, folder)

    def write(batches):
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(base)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            names = batch.column(name_col).to_pylist()
            blobs = batch.column(content_col).to_pylist()
            for name, blob in zip(names, blobs):
                fs.create_dir(posixpath.dirname(f"{root}/{name}"), recursive=True)
                with fs.open_output_stream(f"{root}/{name}") as out:
                    out.write(blob)
            yield pa.RecordBatch.from_pydict(
                {"name": names, "bytes": [len(b) for b in blobs]},
                schema=pa.schema([("name", pa.string()), ("bytes", pa.int64())]),
            )

    return df.select(name_col, content_col).mapInArrow(write, schema)
