"""Operators of the daily room job.

Bookings come from two sources per site and day: the school ``timetable`` export and
the ``duty`` sheet.  Both carry the free-text location at cell position 6.  A room
is *automatic* when the control system can switch it (it is in the site's registry
and not denied) and *manual* otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import room_number
from campusflow.operators.common import blocked_running_sum
from campusflow.operators.logs import cell_by_name, landed_once

TERMINAL_HEADER = "终端编号"

TIMETABLE = "timetable"
DUTY = "duty"
PUBLISHED = "已发布"
TEACHING_WORD = "教学"
# Rooms the switching jobs never touch, even when registered.
DENIED_ROOMS = [101, 102, 103, 106, 309]
LOCATION_POS = 6
STATUS_POS = 5
CLASS_POS = 2
COURSE_POS = 3
# Device command fields: o is the control code, v the on (1) / off (0) value.
CONTROL_CODE = "17"
ALERT_SUBJECT = "课表不一致"


def locations(bookings: DataFrame) -> DataFrame:
    """``site, day, source, location`` of the rows that count as bookings.

    Timetable rows count only when published and the location names a teaching
    building; every duty row counts.
    """
    loc = F.get(F.col("cells"), LOCATION_POS)
    status = F.get(F.col("cells"), STATUS_POS)
    keep = (F.col("source") == DUTY) | (
        (F.col("source") == TIMETABLE) & (status == PUBLISHED) & loc.contains(TEACHING_WORD)
    )
    return bookings.where(keep).select("site", "day", "source", loc.alias("location"))


def rooms_in_use(bookings: DataFrame) -> DataFrame:
    """Distinct ``site, day, source, room``; locations without a convertible number drop out."""
    return (
        locations(bookings)
        .select("site", "day", "source", room_number(F.col("location")).alias("room"))
        .where(F.col("room").isNotNull())
        .distinct()
    )


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct registered ``site, room``."""
    return registry.select("site", "room").distinct().withColumn("_registered", F.lit(True))


def room_split(rooms: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``kind``: 'automatic' for registered, non-denied rooms; 'manual' otherwise."""
    automatic = F.col("_registered").isNotNull() & ~F.col("room").isin(DENIED_ROOMS)
    return (
        rooms.join(registry_keys(registry), ["site", "room"], "left")
        .withColumn("kind", F.when(automatic, "automatic").otherwise("manual"))
        .select("site", "day", "source", "room", "kind")
    )


def read_status(reads: DataFrame) -> DataFrame:
    """``site, day, timetable_ok, duty_ok`` per (site, day) in the reads; null means no read."""
    return reads.groupBy("site", "day").agg(
        F.bool_or(F.when(F.col("source") == TIMETABLE, F.col("read_ok"))).alias("timetable_ok"),
        F.bool_or(F.when(F.col("source") == DUTY, F.col("read_ok"))).alias("duty_ok"),
    )


def _sorted_set(c: Column) -> Column:
    return F.array_sort(F.collect_set(c))


def room_sets(split: DataFrame) -> DataFrame:
    """Per (site, day): automatic rooms of each source and the duty source's manual rooms."""
    auto = F.col("kind") == "automatic"
    return split.groupBy("site", "day").agg(
        _sorted_set(F.when(auto & (F.col("source") == TIMETABLE), F.col("room"))).alias("_tt"),
        _sorted_set(F.when(auto & (F.col("source") == DUTY), F.col("room"))).alias("_duty"),
        _sorted_set(F.when(~auto & (F.col("source") == DUTY), F.col("room"))).alias("_duty_manual"),
    )


def _when_read(ok: str, values: str) -> Column:
    empty = F.array().cast("array<bigint>")
    return F.when(F.col(ok), F.coalesce(F.col(values), empty))


def reconcile(split: DataFrame, reads: DataFrame) -> DataFrame:
    """Per (site, day) in the reads: both automatic sets, their differences and a status.

    A source whose read failed, or was never attempted, has a null set and gives
    'source_missing'; otherwise equal sets 'match' and different ones 'mismatch'.
    Manual rooms never cause a mismatch.
    """
    joined = read_status(reads).join(room_sets(split), ["site", "day"], "left")
    tt = _when_read("timetable_ok", "_tt")
    duty = _when_read("duty_ok", "_duty")
    return joined.select(
        "site",
        "day",
        F.when(tt.isNull() | duty.isNull(), "source_missing")
        .when(tt == duty, "match")
        .otherwise("mismatch")
        .alias("status"),
        tt.alias("timetable_auto"),
        duty.alias("duty_auto"),
        F.array_sort(F.array_except(tt, duty)).alias("only_timetable"),
        F.array_sort(F.array_except(duty, tt)).alias("only_duty"),
        _when_read("duty_ok", "_duty_manual").alias("duty_manual"),
    )


def _command(df: DataFrame, value: str) -> DataFrame:
    return df.select(
        "site",
        "day",
        "room",
        "address",
        F.lit(CONTROL_CODE).alias("o"),
        F.lit(value).alias("v"),
        F.lit("0").alias("id"),
    )


def power_on_plan(split: DataFrame, reads: DataFrame, registry: DataFrame) -> DataFrame:
    """One switch-on command per automatic duty room and registry row, for readable duty days."""
    duty_ok = reads.where((F.col("source") == DUTY) & F.col("read_ok")).select("site", "day").distinct()
    rooms = split.where((F.col("source") == DUTY) & (F.col("kind") == "automatic")).join(
        duty_ok, ["site", "day"], "left_semi"
    )
    addresses = registry.select("site", "room", "address")
    return _command(rooms.join(addresses, ["site", "room"]), "1")


def unbooked_power_on(on_plan: DataFrame, split: DataFrame, reads: DataFrame) -> DataFrame:
    """Switch-on commands for rooms the timetable does not book that day: wasted switching.

    ``site, day, room, address`` of each command whose room is not among the
    timetable's automatic rooms of that (site, day).  Only days whose timetable read
    succeeded are compared; an unread timetable says nothing about the bookings.
    """
    tt_ok = reads.where((F.col("source") == TIMETABLE) & F.col("read_ok")).select("site", "day").distinct()
    booked = split.where((F.col("source") == TIMETABLE) & (F.col("kind") == "automatic")).select("site", "day", "room")
    return (
        on_plan.join(tt_ok, ["site", "day"], "left_semi")
        .join(booked, ["site", "day", "room"], "left_anti")
        .select("site", "day", "room", "address")
    )


def power_off_plan(reads: DataFrame, registry: DataFrame) -> DataFrame:
    """A switch-off command for every registry row of the site, for each (site, day) read."""
    days = reads.select("site", "day").distinct()
    addresses = registry.select("site", "room", "address")
    return _command(days.join(addresses, "site"), "0")


def set_text(c: Column) -> Column:
    """A room set as the alert shows it: '{202, 302}', 'set()' when empty, '[]' when unread."""
    joined = F.array_join(F.transform(c, lambda r: r.cast("string")), ", ")
    return F.when(c.isNull(), "[]").when(F.size(c) == 0, "set()").otherwise(F.concat(F.lit("{"), joined, F.lit("}")))


def mismatch_alerts(reconciled: DataFrame) -> DataFrame:
    """An alert row for each (site, day) whose status is not 'match'."""
    body = F.concat(F.lit("校园"), set_text(F.col("timetable_auto")), F.lit("；\n文件"), set_text(F.col("duty_auto")))
    return reconciled.where(F.col("status") != "match").select(
        "site", "day", "status", F.lit(ALERT_SUBJECT).alias("subject"), body.alias("body")
    )


def operations(reconciled: DataFrame, on_plan: DataFrame, registry: DataFrame) -> DataFrame:
    """The daily summary per (site, day): status, sets, duty manual rooms, command counts."""
    n_on = on_plan.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_on"))
    n_off = registry.groupBy("site").agg(F.count(F.lit(1)).alias("n_off"))
    return (
        reconciled.join(n_on, ["site", "day"], "left")
        .join(n_off, "site", "left")
        .select(
            "site",
            "day",
            "status",
            "timetable_auto",
            "duty_auto",
            "duty_manual",
            F.coalesce("n_on", F.lit(0)).cast("long").alias("n_on"),
            F.coalesce("n_off", F.lit(0)).cast("long").alias("n_off"),
        )
    )


def timetable_slice(
    bookings: DataFrame, start: dt.date, end: dt.date, class_ids: list[str] | None = None
) -> DataFrame:
    """Published timetable rows of the given classes with start <= day <= end."""
    cls = F.get(F.col("cells"), CLASS_POS)
    cond = (
        (F.col("source") == TIMETABLE)
        & F.col("day").between(F.lit(start), F.lit(end))
        & (F.get(F.col("cells"), STATUS_POS) == PUBLISHED)
    )
    if class_ids is not None:
        cond = cond & cls.isin(list(class_ids))
    return bookings.where(cond).select(
        "site",
        "day",
        "row_no",
        cls.alias("class"),
        F.get(F.col("cells"), COURSE_POS).alias("course"),
        F.get(F.col("cells"), LOCATION_POS).alias("location"),
    )


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """``site, room, n, addresses`` for rooms listed more than once in a site's registry."""
    return (
        registry.groupBy("site", "room")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("address")).alias("addresses"))
        .where(F.col("n") > 1)
    )


def usage_summary(split: DataFrame) -> DataFrame:
    """Per (site, room): kind and the days in use by each source and by both."""
    per_day = split.groupBy("site", "room", "day").agg(
        F.min("kind").alias("kind"),
        F.bool_or(F.col("source") == TIMETABLE).alias("tt"),
        F.bool_or(F.col("source") == DUTY).alias("duty"),
    )
    return per_day.groupBy("site", "room").agg(
        F.min("kind").alias("kind"),
        F.count(F.when(F.col("tt"), 1)).alias("timetable_days"),
        F.count(F.when(F.col("duty"), 1)).alias("duty_days"),
        F.count(F.when(F.col("tt") & F.col("duty"), 1)).alias("both_days"),
    )


def site_summary(reconciled: DataFrame) -> DataFrame:
    """Per site: days compared and how many matched, disagreed or missed a source."""
    return reconciled.groupBy("site").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("status") == "match", 1)).alias("n_match"),
        F.count(F.when(F.col("status") == "mismatch", 1)).alias("n_mismatch"),
        F.count(F.when(F.col("status") == "source_missing", 1)).alias("n_missing"),
    )


def alert_runs(reconciled: DataFrame) -> DataFrame:
    """Runs of a site's checked days that did not match, to tell a one-day slip from a
    standing disagreement.

    Days are taken in date order among the days the site was checked; a 'match' day
    ends a run, a day with no check does not.  ``site, start_day, end_day, days,
    mismatch_days, missing_days, calendar_days``.  The run of a day is the number of
    match days before it, a running count per site blocked by year, so a long history
    is not one window partition.
    """
    checked = reconciled.select(
        "site", "day", "status", F.when(F.col("status") == "match", 1).otherwise(0).alias("_match")
    )
    numbered = blocked_running_sum(checked, ["site"], F.year("day"), ["day"], "_match", "_run")
    return (
        numbered.where(F.col("status") != "match")
        .groupBy("site", "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).alias("days"),
            F.count(F.when(F.col("status") == "mismatch", 1)).alias("mismatch_days"),
            F.count(F.when(F.col("status") == "source_missing", 1)).alias("missing_days"),
        )
        .select(
            "site",
            "start_day",
            "end_day",
            "days",
            "mismatch_days",
            "missing_days",
            (F.datediff("end_day", "start_day") + 1).alias("calendar_days"),
        )
    )


def idle_days(rooms: DataFrame, reads: DataFrame, registry: DataFrame) -> DataFrame:
    """``site, room, days_checked, idle_days`` per registered room.

    A day is checked when both sources could be read; the room is idle on it when neither
    books it.  Bookings are counted per room, so idle days need no table of all
    rooms and days.
    """
    checked = read_status(reads).where("timetable_ok and duty_ok").select("site", "day")
    days = checked.groupBy("site").agg(F.count("*").alias("days_checked"))
    booked = rooms.select("site", "day", "room").distinct().join(checked, ["site", "day"], "left_semi")
    used = booked.groupBy("site", "room").agg(F.count("*").alias("days_used"))
    total = F.coalesce("days_checked", F.lit(0))
    return (
        registry.select("site", "room")
        .distinct()
        .join(days, "site", "left")
        .join(used, ["site", "room"], "left")
        .select("site", "room", total.alias("days_checked"), (total - F.coalesce("days_used", F.lit(0))).alias("idle_days"))
    )


def read_failures(reads: DataFrame) -> DataFrame:
    """Failed reads per (site, source, detail): count and first and last day."""
    return (
        reads.where(~F.col("read_ok"))
        .groupBy("site", "source", "detail")
        .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def terminal_rows(rows: DataFrame) -> DataFrame:
    """``site, day, room, n_rows`` of log rows, by the number that ends their terminal's name.

    Rows of other terminals have a null ``room``.
    """
    number = F.regexp_extract(cell_by_name(TERMINAL_HEADER), r"[0-9]+\z", 0).try_cast("long").alias("room")
    once = landed_once(rows.select("site", "day", "path", "row_no", number))
    return once.groupBy("site", "day", "room").agg(F.count(F.lit(1)).alias("n_rows"))


def terminal_use(terminals: DataFrame, rooms: DataFrame, reads: DataFrame, registry: DataFrame) -> DataFrame:
    """``site, day, room, n_rows, status``: whether each registered room was booked, used, or both.

    Only days with log rows and with a successful read of both booking sources are compared.
    ``status`` is 'used', 'unused' (booked, no log rows) or 'unbooked'.
    """
    keys = ["site", "day", "room"]
    read = reads.where("read_ok").groupBy("site", "day").agg(F.count_distinct("source").alias("n")).where("n = 2")
    compared = read.join(terminals, ["site", "day"], "left_semi")
    booked = rooms.select(*keys).distinct().withColumn("booked", F.lit(True))
    found = booked.join(terminals.where("room IS NOT NULL"), keys, "full").join(registry, ["site", "room"], "left_semi")
    status = F.when(F.col("booked").isNull(), "unbooked").when(F.col("n_rows").isNull(), "unused").otherwise("used")
    return found.join(compared, ["site", "day"], "left_semi").select(*keys, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), status.alias("status"))
