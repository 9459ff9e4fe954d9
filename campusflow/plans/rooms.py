"""Room jobs over a data folder holding ``room_bookings``, ``source_reads`` and ``room_registry``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import rooms as R
from campusflow.operators.common import snapshot
from campusflow.sources.tables import read_table

SPAN_START = dt.date(2024, 9, 2)
SPAN_END = dt.date(2025, 1, 19)


def _bookings(spark, data_dir):
    return read_table(spark, data_dir, "room_bookings").select("site", "day", "source", "row_no", "cells")


def _reads(spark, data_dir):
    return read_table(spark, data_dir, "source_reads").select("site", "day", "source", "read_ok", "detail")


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "room_registry").select("site", "room", "address")


def rooms_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rooms in use per site, day and source."""
    return R.rooms_in_use(_bookings(spark, data_dir))


def room_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms in use split into automatic and manual."""
    return R.room_split(R.rooms_in_use(_bookings(spark, data_dir)), _registry(spark, data_dir))


def room_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, whether both sources agree on the automatic rooms."""
    return R.reconcile(room_split(spark, data_dir), _reads(spark, data_dir)).drop("duty_manual")


def power_on_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning switch-on commands."""
    return R.power_on_plan(room_split(spark, data_dir), _reads(spark, data_dir), _registry(spark, data_dir))


def power_off_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening switch-off commands."""
    return R.power_off_plan(_reads(spark, data_dir), _registry(spark, data_dir))


def mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages for days whose sources disagree or could not be read."""
    return R.mismatch_alerts(room_reconciliation(spark, data_dir))


def operations_from(bookings: DataFrame, reads: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """All tables of the daily room job from booking rows, source reads and the registry."""
    split = R.room_split(R.rooms_in_use(bookings), registry)
    reconciled = R.reconcile(split, reads)
    on_plan = R.power_on_plan(split, reads, registry)
    return {
        "room_split": split,
        "room_reconciliation": reconciled.drop("duty_manual"),
        "power_on_plan": on_plan,
        "power_off_plan": R.power_off_plan(reads, registry),
        "mismatch_alerts": R.mismatch_alerts(reconciled),
        "room_operations": R.operations(reconciled, on_plan, registry),
    }


def room_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily room summary per site and day."""
    tables = operations_from(_bookings(spark, data_dir), _reads(spark, data_dir), _registry(spark, data_dir))
    return tables["room_operations"]


def run_room_operations(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the split, both plans, the alerts and the summary under ``out_dir``.

    Nothing is sent to any device and no mail is delivered: the plans and alerts are
    tables for the systems that do.
    """
    return write_tables(operations_from(_bookings(spark, data_dir), _reads(spark, data_dir), _registry(spark, data_dir)), out_dir)


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as Parquet under its name in ``out_dir``; returns the folders."""
    out = out_dir.rstrip("/")
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def room_terminal_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked rooms against activity on the rooms' terminals: rooms powered for nothing or used without a booking."""
    terminals = snapshot(R.terminal_rows(read_table(spark, data_dir, "log_rows")), "terminals")
    return R.terminal_use(terminals, rooms_in_use(spark, data_dir), _reads(spark, data_dir), _registry(spark, data_dir))


def timetable_slice(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = SPAN_START,
    end: dt.date = SPAN_END,
    class_ids: list[str] | None = None,
) -> DataFrame:
    """Published timetable lessons of chosen classes between two days."""
    return R.timetable_slice(_bookings(spark, data_dir), start, end, class_ids)


def registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms listed more than once in a site's registry."""
    return R.registry_duplicates(_registry(spark, data_dir))


def room_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in use per room and source over the whole span."""
    return R.usage_summary(room_split(spark, data_dir))


def site_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how many days matched, disagreed or missed a source."""
    return R.site_summary(room_reconciliation(spark, data_dir))


def source_read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed source reads per site, source and reason."""
    return R.read_failures(_reads(spark, data_dir))


def room_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered room: checked days, and those on which neither source booked it."""
    return R.idle_days(rooms_in_use(spark, data_dir), _reads(spark, data_dir), _registry(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, runs of consecutive checked days whose sources disagreed or were unread."""
    return R.alert_runs(room_reconciliation(spark, data_dir))


def power_plan_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms switched on in the morning but not booked in that day's timetable."""
    split = room_split(spark, data_dir)
    reads = _reads(spark, data_dir)
    on_plan = R.power_on_plan(split, reads, _registry(spark, data_dir))
    return R.unbooked_power_on(on_plan, split, reads)
