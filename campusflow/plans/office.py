"""Jobs that start from landed Office files (a table ``office_files`` of
``path, modified, length, content``): listing, workbook audit and decode, duty day
sheets, Word tables, and the log, room and timetable jobs run straight from files.

The ``run_*`` jobs take such a table, or a landing folder read by
:func:`campusflow.sources.office.read_landed`, and write all their results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import folder_of
from campusflow.operators import logs as L
from campusflow.operators.common import snapshot
from campusflow.plans import rooms as room_plans
from campusflow.plans import timetable as tt_plans
from campusflow.session import temporary_tables
from campusflow.sources import office as O
from campusflow.sources.tables import read_table

SPAN_START = dt.date(2024, 9, 2)
SPAN_END = dt.date(2025, 1, 19)
LOG_FOLDER_MARK = "syslog"
DUTY_FOLDER_MARK = "duty"
# A duty folder .../pNN/duty/batchBBB and its school twin .../pNN/school/batchBBB are site SNNBBB.
SITE_FOLDER = r"(?:^|/)p([0-9]+)/(duty|school)/batch([0-9]+)\z"
EXPORT_NAME = r"/timetable_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "office_files").select("path", "modified", "length", "content")


def _xlsx(files: DataFrame, mark: str | None = None) -> DataFrame:
    out = files.where(O.ends_with(F.col("path"), "xlsx"))
    return out.where(_below(mark)) if mark else out


def _below(folder: str) -> Column:
    """Whether ``path`` has a folder of this name in it."""
    return F.concat(F.lit("/"), "path").contains(f"/{folder}/")


def _days(days: list[dt.date] | None) -> list[dt.date]:
    return list(days) if days is not None else O.day_span(SPAN_START, SPAN_END)


def office_file_listing(spark: SparkSession, data_dir: str, folder: str | None = None, ext: str = "xlsx") -> DataFrame:
    """Landed files directly in ``folder`` (every folder when None) ending in '.' + ext."""
    return O.list_files(_files(spark, data_dir), folder, ext)


def workbook_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per landed '.xlsx' workbook: loaded, empty, corrupt, error or missing."""
    return O.workbook_audit(O.decode_workbooks(_xlsx(_files(spark, data_dir))))


def workbook_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the first sheet of every loaded workbook, with its header."""
    return O.workbook_rows(O.decode_workbooks(_xlsx(_files(spark, data_dir))))


def _duty_decoded(files: DataFrame, days: list[dt.date]) -> DataFrame:
    return O.decode_workbooks(_xlsx(files, DUTY_FOLDER_MARK), O.sheet_names(days))


def dated_sheet_rows(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Booking rows of the duty workbooks' day sheets (named MM.DD) for the requested days."""
    days = _days(days)
    return O.dated_rows(_duty_decoded(_files(spark, data_dir), days), days)


def duty_source_days(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """For each duty workbook and requested day: whether the day sheet exists, and its rows."""
    days = _days(days)
    files = _xlsx(_files(spark, data_dir), DUTY_FOLDER_MARK)
    return O.dated_status(files.select("path"), _duty_decoded(files, days), days)


def _decoded_documents(files: DataFrame) -> DataFrame:
    return O.decode_documents(files.where(O.ends_with(F.col("path"), "docx")))


def doc_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every top-level table of the landed Word timetables."""
    return O.document_rows(_decoded_documents(_files(spark, data_dir)))


def timetable_import_from_docx(spark: SparkSession, data_dir: str, year: str = tt_plans.DEFAULT_YEAR) -> DataFrame:
    """The timetable import run from landed Word files; unreadable files are rejected first."""
    return docx_import_tables(_files(spark, data_dir), year)["timetable_import"]


def docx_import_tables(files: DataFrame, year: str = tt_plans.DEFAULT_YEAR) -> dict[str, DataFrame]:
    """All import tables from landed Word files, the reject table including 'unreadable'.

    Each file is decoded once.
    """
    return document_tables(snapshot(_decoded_documents(files), "documents"), year)


def document_tables(decoded: DataFrame, year: str = tt_plans.DEFAULT_YEAR) -> dict[str, DataFrame]:
    """All import tables from decoded Word files."""
    return tt_plans.import_tables(O.document_rows(decoded), year, O.unreadable_documents(decoded))


def run_timetable_import_from_docx(spark: SparkSession, files: DataFrame, out_dir: str, year: str = tt_plans.DEFAULT_YEAR) -> dict[str, str]:
    """Write the import rows, the reject table and one workbook per document, from landed Word files."""
    with temporary_tables(spark):
        return tt_plans.write_import(docx_import_tables(files, year), out_dir)


def login_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The audit of the landed log workbooks, and login counts per folder and user of the loaded ones.

    Each file is decoded once.
    """
    return log_workbook_tables(snapshot(O.decode_workbooks(_xlsx(files, LOG_FOLDER_MARK)), "workbooks"))


def log_workbook_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """The tables of :func:`login_tables` from decoded log workbooks."""
    rows = O.workbook_rows(decoded).withColumn("site", folder_of(F.col("path")))
    users = L.with_user_by_position(rows, L.merged_layout(rows), 1)
    return {
        "workbook_audit": O.workbook_audit(decoded),
        "login_activity": L.login_counts(users).withColumnRenamed("site", "folder"),
    }


def login_activity_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login counts per folder and user from landed log workbooks: list, audit, decode, merge, count."""
    return login_tables(_files(spark, data_dir))["login_activity"]


def run_login_activity_from_workbooks(spark: SparkSession, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the file audit and the login counts of landed log workbooks."""
    with temporary_tables(spark):
        return room_plans.write_tables(login_tables(files), out_dir)


def _site(path_col) -> F.Column:
    folder = folder_of(path_col)
    return F.concat(
        F.lit("S"), F.regexp_extract(folder, SITE_FOLDER, 1), F.regexp_extract(folder, SITE_FOLDER, 3)
    )


def workbook_room_inputs(files: DataFrame, days: list[dt.date] | None = None, workbooks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Booking rows and source reads of the room job, from duty and school workbooks.

    A day belongs to a site when one of its duty workbooks has that day's sheet or its
    school folder has that day's timetable export.  The duty read succeeds when some
    duty workbook has the sheet; the timetable read when the export is loaded or empty.
    Each file is decoded once.  ``workbooks`` may hold the decoded first sheets of the
    files, which saves decoding the exports.
    """
    days = _days(days)
    duty_decoded = snapshot(_duty_decoded(files, days), "duty")
    duty_rows = O.dated_rows(duty_decoded, days).select(
        _site(F.col("path")).alias("site"), "day", F.lit("duty").alias("source"), "row_no", "cells"
    )
    duty_days = (
        duty_decoded.where(F.col("kind") == "sheet")
        .select(_site(F.col("path")).alias("site"), F.explode(O.days_of_sheet(F.col("sheet"), days)).alias("day"))
        .distinct()
    )
    is_export = _below("school") & F.col("path").rlike(EXPORT_NAME)
    if workbooks is None:
        workbooks = snapshot(O.decode_workbooks(_xlsx(files).where(is_export)), "school")
    school_decoded = workbooks.where(is_export)
    export_day = F.to_date(F.regexp_extract(F.col("path"), EXPORT_NAME, 1))
    school_status = O.workbook_audit(school_decoded).select(
        _site(F.col("path")).alias("site"),
        export_day.alias("day"),
        F.col("status").isin("loaded", "empty").alias("ok"),
    )
    school_rows = O.workbook_rows(school_decoded).select(
        _site(F.col("path")).alias("site"), export_day.alias("day"), F.lit("timetable").alias("source"), "row_no", "cells"
    )
    tt_ok = school_status.groupBy("site", "day").agg(F.bool_or("ok").alias("timetable_ok"))
    pairs = duty_days.select("site", "day").unionByName(tt_ok.select("site", "day")).distinct()
    status = pairs.join(duty_days.withColumn("duty_ok", F.lit(True)), ["site", "day"], "left").join(
        tt_ok, ["site", "day"], "left"
    )
    reads = status.select(
        "site",
        "day",
        F.inline(
            F.array(
                F.struct(F.lit("timetable").alias("source"), F.coalesce("timetable_ok", F.lit(False)).alias("read_ok")),
                F.struct(F.lit("duty").alias("source"), F.coalesce("duty_ok", F.lit(False)).alias("read_ok")),
            )
        ),
    ).withColumn("detail", F.lit(None).cast("string"))
    return {
        "bookings": duty_rows.unionByName(school_rows),
        "reads": reads,
        "audit": O.workbook_audit(school_decoded).unionByName(O.day_sheet_audit(duty_decoded)),
    }


def run_room_operations_from_workbooks(
    spark: SparkSession, files: DataFrame, registry: DataFrame, out_dir: str, days: list[dt.date] | None = None
) -> dict[str, str]:
    """Write the file audit, both switch plans, the alerts and the summary, from landed workbooks.

    Nothing is sent to any device or mailbox.
    """
    with temporary_tables(spark):
        inputs = workbook_room_inputs(files, days)
        tables = room_plans.operations_from(inputs["bookings"], inputs["reads"], registry)
        return room_plans.write_tables({"workbook_audit": inputs["audit"], **tables}, out_dir)


def room_operations_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily room job run from landed duty and timetable workbooks."""
    inputs = workbook_room_inputs(_files(spark, data_dir))
    registry = read_table(spark, data_dir, "room_registry").select("site", "room", "address")
    return room_plans.operations_from(inputs["bookings"], inputs["reads"], registry)["room_operations"]


def run_office_folder(
    spark: SparkSession,
    folder: str,
    registry: DataFrame,
    out_dir: str,
    expected: Iterable[str] = (),
    days: list[dt.date] | None = None,
    year: str = tt_plans.DEFAULT_YEAR,
) -> dict[str, str]:
    """Run the login, room and timetable jobs from a landing folder and write all their tables.

    Takes every file below ``folder``.  Also writes ``file_status``: what became of each
    file, and of each of the ``expected`` paths (relative to the folder) that did not land.
    Damaged files get a status and never end the job.  A rerun over the same folder leaves
    the same tables.  Returns the folder of each output.
    """
    out = out_dir.rstrip("/")
    with temporary_tables(spark):
        listing = O.list_landed(spark, folder)
        files = O.with_contents(listing, folder)
        workbooks = snapshot(O.decode_workbooks(_xlsx(files)), "workbooks")
        documents = snapshot(_decoded_documents(files), "documents")
        wanted = spark.createDataFrame([(path,) for path in expected], "path string")
        status = {"file_status": O.file_status(listing, workbooks, documents, wanted)}
        logins = {"login_activity": log_workbook_tables(workbooks.where(_below(LOG_FOLDER_MARK)))["login_activity"]}
        inputs = workbook_room_inputs(files, days, workbooks)
        operations = room_plans.operations_from(inputs["bookings"], inputs["reads"], registry)
        paths = room_plans.write_tables({**status, **logins, **operations}, out)
        return paths | tt_plans.write_import(document_tables(documents, year), out)
