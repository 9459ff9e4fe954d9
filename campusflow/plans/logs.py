"""Login-log jobs over a data folder holding the ``log_rows`` table.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame; the
``run_*`` job writes its tables to an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import logs as L
from campusflow.session import fresh_dir
from campusflow.sinks.files import write_partitioned, write_text_per_key
from campusflow.sinks.merged_log import write_merged_log
from campusflow.sources.tables import read_table

AS_OF = dt.date(2025, 1, 20)
WINDOW_DAYS = 10
SPAN_START = dt.date(2024, 9, 2)
SPAN_END = dt.date(2025, 1, 19)

ROW_COLUMNS = ["site", "day", "path", "row_no", "landed_at", "header", "cells"]


def _log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_rows").select(*ROW_COLUMNS)


def windowed_users(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows of the ten days before ``as_of`` with ``user`` = merged column 1 of the window."""
    rows = L.trailing_days(_log_rows(spark, data_dir), as_of, days)
    return L.with_user_by_position(rows, L.merged_layout(rows), 1)


def login_activity(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Per site and user, how many rows the user has in the window's log files."""
    return L.login_counts(windowed_users(spark, data_dir, as_of, days))


def log_totals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Per site: rows in the window, rows without a user, distinct users."""
    return L.totals_per_site(windowed_users(spark, data_dir, as_of, days))


def login_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """The login report's text lines per site."""
    users = windowed_users(spark, data_dir, as_of, days)
    return L.report_lines(L.login_counts(users), L.totals_per_site(users))


def merged_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged column layout of each site's log files over the whole span."""
    return L.merged_layout(_log_rows(spark, data_dir))


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log rows aligned to their site's merged layout."""
    rows = _log_rows(spark, data_dir)
    return L.aligned_rows(rows, L.merged_layout(rows))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of each landed log file, with its earliest landing time."""
    return L.rows_per_file(_log_rows(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: rows, files and distinct users (header '用户名')."""
    return L.daily_activity(L.with_user_by_header(_log_rows(spark, data_dir)))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: exact rows and approximate distinct users."""
    return L.approx_daily_activity(L.with_user_by_header(_log_rows(spark, data_dir)))


def weekly_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and ISO week: rows, days with rows and distinct users, to follow use over a term."""
    return L.weekly_activity(L.with_user_by_header(_log_rows(spark, data_dir)))


def user_daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, user and day: the user's rows."""
    return L.user_daily_counts(L.with_user_by_header(_log_rows(spark, data_dir)))


def log_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows whose time text is unreadable or names another day."""
    return L.time_check(_log_rows(spark, data_dir))


def late_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed on or after the second morning after their day."""
    files = L.rows_per_file(_log_rows(spark, data_dir)).select("path", "site", "day", "landed_at")
    return L.late_files(files, WINDOW_DAYS)


def login_sessions(spark: SparkSession, data_dir: str, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of each site's users: log rows with no more than ``pause`` between neighbours."""
    rows = L.with_user_by_header(_log_rows(spark, data_dir))
    return L.login_sessions(rows.withColumn("ts", L.parse_log_time(L.cell_by_name(L.TIME_HEADER))), pause)


def missing_log_days(spark: SparkSession, data_dir: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Runs of days on which a site has no log rows, so that counts over them are too low."""
    return L.missing_days(read_table(spark, data_dir, "log_rows"), start, end)


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts logged under several spellings, which the login report counts as different people."""
    return L.name_variants(L.with_user_by_header(_log_rows(spark, data_dir)))


def update_user_summaries(rows: DataFrame, path: str) -> None:
    """Store one summary of users per site and day at ``path``, replacing the days that ``rows`` holds whole."""
    write_partitioned(L.daily_user_summaries(L.with_user_by_header(rows)), path, ["day"])


def window_users(spark: SparkSession, path: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Approximate distinct users in every window of ``days`` days, from the summaries stored at ``path``."""
    return L.window_users(spark.read.schema("site string, users binary, day date").parquet(path), days)


def approx_window_users(spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Approximate distinct users per site in every ten-day window, by way of stored daily summaries."""
    path = fresh_dir(spark, "user-summaries")
    update_user_summaries(_log_rows(spark, data_dir), path)
    return window_users(spark, path, days)


def run_login_analysis(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = AS_OF, days: int = WINDOW_DAYS
) -> dict[str, str]:
    """The whole login analysis for one window, written under ``out_dir``.

    The merged log is read with :func:`campusflow.sinks.merged_log.read_merged_log`, which
    gives all days one layout, also those of earlier runs.  Writes the load audit of the window's files, the merged log of the window
    (partitioned by site and day, a rerun replacing only those partitions), the counts
    and one UTF-8 report file per site.  Returns the folder of each output.
    """
    rows = L.trailing_days(_log_rows(spark, data_dir), as_of, days)
    layout = L.merged_layout(rows)
    users = L.with_user_by_position(rows, layout, 1)
    counts = L.login_counts(users)
    totals = L.totals_per_site(users)
    out = out_dir.rstrip("/")
    paths = {
        "rows_per_file": f"{out}/rows_per_file",
        "merged_log": f"{out}/merged_log",
        "login_activity": f"{out}/login_activity",
        "login_report": f"{out}/login_report",
    }
    L.rows_per_file(rows).write.mode("overwrite").parquet(paths["rows_per_file"])
    write_merged_log(rows, paths["merged_log"])
    counts.write.mode("overwrite").parquet(paths["login_activity"])
    write_text_per_key(L.report_lines(counts, totals), paths["login_report"], "site", "line_no", "line")
    return paths
