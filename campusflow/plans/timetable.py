"""Timetable import jobs over a data folder holding ``timetable_cells`` (or landed Word files)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import export_name
from campusflow.operators import timetable as TT
from campusflow.session import temporary_tables
from campusflow.sinks.files import write_named_files
from campusflow.sinks.workbook import build_workbook
from campusflow.sources.tables import read_table

DEFAULT_YEAR = "2025"
SHEET_NAME = "课表"


def import_tables(cells: DataFrame, year: str = DEFAULT_YEAR, extra_rejects: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every table of the timetable import from table rows ``doc, table_no, row_no, cells``.

    ``extra_rejects`` (``doc, reason, detail``) are documents rejected before their rows
    were read, such as unreadable files; they come first in the reject table.
    """
    rows = TT.stripped_rows(cells)
    nonblank = rows.where(~F.col("blank"))
    firsts = TT.table_firsts(nonblank)
    docs = TT.doc_headers(firsts)
    tables = TT.table_info(firsts, docs)
    data = TT.data_rows(rows, tables)
    rejects = TT.rejects(docs, tables, TT.doc_checks(data))
    if extra_rejects is not None:
        rejects = extra_rejects.select("doc", "reason", "detail").unionByName(
            rejects.join(extra_rejects.select("doc"), "doc", "left_anti")
        )
    kept = data.join(rejects.select("doc"), "doc", "left_anti")
    lessons = TT.lesson_rows(TT.lesson_dates(kept, year))
    return {
        "doc_header_map": TT.header_map(docs),
        "numbered_doc_rows": data.select("doc", "table_no", "row_no", "cells"),
        "timetable_rejects": rejects,
        "lesson_dates": TT.lesson_dates(data.where(F.col("date_cell").isNotNull()), year).select(
            "doc", "table_no", "row_no", "month", "day", "date_text"
        ),
        "lessons": lessons,
        "timetable_import": lessons.select(*TT.IMPORT_COLUMNS),
        "docs": docs.select("doc"),
    }


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timetable_cells").select("doc", "table_no", "row_no", "cells")


def _tables(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> dict[str, DataFrame]:
    return import_tables(_cells(spark, data_dir), year)


def doc_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's header names and the standard column each maps to."""
    return _tables(spark, data_dir)["doc_header_map"]


def numbered_doc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of each document, padded to the header width."""
    return _tables(spark, data_dir)["numbered_doc_rows"]


def timetable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reason per rejected document."""
    return _tables(spark, data_dir)["timetable_rejects"]


def lesson_dates(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Lesson dates with the month carried down each document."""
    return _tables(spark, data_dir, year)["lesson_dates"]


def lesson_times(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Start and end of each imported lesson."""
    return _tables(spark, data_dir, year)["lessons"].select(
        "doc", "table_no", "row_no", "start_text", "end_text", "start_ts", "end_ts"
    )


def lesson_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course titles with clock ranges removed."""
    return _tables(spark, data_dir)["lessons"].select("doc", "table_no", "row_no", "title")


def lesson_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned teachers, their status and cleaned locations."""
    return _tables(spark, data_dir)["lessons"].select(
        "doc", "table_no", "row_no", "teacher", "teacher_status", "location"
    )


def timetable_import(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """The eight-column lesson import rows of every accepted document."""
    return _tables(spark, data_dir, year)["timetable_import"]


def import_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported rows whose date or time was guessed."""
    return TT.warnings(_tables(spark, data_dir)["lessons"])


def timetable_doc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status line per document."""
    t = _tables(spark, data_dir)
    return TT.doc_status(t["docs"], t["timetable_rejects"], t["timetable_import"])


def lessons_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching load per teacher."""
    return TT.teacher_load(_tables(spark, data_dir)["timetable_import"])


def teacher_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lessons, documents and hours per teacher and ISO week over all imported timetables."""
    return TT.teacher_weekly_load(_tables(spark, data_dir)["timetable_import"])


def teacher_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping lessons of the same teacher."""
    return TT.schedule_conflicts(_tables(spark, data_dir)["timetable_import"])


def _workbook_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["table_no", "row_no"])
    cols = ["title", "form", "teacher", "teacher_status", "start_text", "end_text", "location", "staff_audit"]
    content = build_workbook(SHEET_NAME, TT.EXPORT_HEADER, pdf[cols].values.tolist())
    return pd.DataFrame({"doc": [pdf["doc"].iloc[0]], "content": [content]})


def workbooks(imported: DataFrame) -> DataFrame:
    """``doc, name, content``: one import workbook per document with imported rows.

    One group per document, built on an executor; a document's workbook is one file,
    so its rows must meet in one task.
    """
    cols = ["doc", "table_no", "row_no", "title", "form", "teacher", "teacher_status", "start_text", "end_text", "location", "staff_audit"]
    built = imported.select(*cols).groupBy("doc").applyInPandas(_workbook_group, "doc string, content binary")
    return built.select("doc", export_name(F.col("doc")).alias("name"), "content")


def timetable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One import workbook per imported document, named after it."""
    return workbooks(_tables(spark, data_dir)["timetable_import"])


def run_timetable_import(spark: SparkSession, data_dir: str, out_dir: str, year: str = DEFAULT_YEAR) -> dict[str, str]:
    """Write the import rows, the reject table and one workbook file per document."""
    with temporary_tables(spark):
        return write_import(_tables(spark, data_dir, year), out_dir)


def write_import(t: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the outputs of :func:`import_tables` under ``out_dir``."""
    out = out_dir.rstrip("/")
    paths = {
        "timetable_import": f"{out}/timetable_import",
        "timetable_rejects": f"{out}/timetable_rejects",
        "timetable_workbooks": f"{out}/workbooks",
    }
    t["timetable_import"].write.mode("overwrite").parquet(paths["timetable_import"])
    t["timetable_rejects"].write.mode("overwrite").parquet(paths["timetable_rejects"])
    # Documents of one name in different folders keep their folders.
    # The scheme and host of a full path are not part of a folder's name.
    place = F.regexp_replace("doc", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    folder = F.regexp_replace(F.regexp_extract(place, r"^(.*/)?[^/]*$", 1), r"^/+|(^|/)\.\.(?=/)", "")
    built = workbooks(t["timetable_import"]).withColumn("name", F.concat(folder, "name"))
    write_named_files(built, paths["timetable_workbooks"]).count()
    return paths
