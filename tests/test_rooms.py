"""Room job on hand-made bookings: split, plans, reconciliation statuses and alerts."""

from __future__ import annotations

import datetime as dt

from campusflow.plans.rooms import operations_from

DAY = dt.date(2024, 10, 8)
REGISTERED = [104, 105, 202, 203, 204, 302, 303, 304, 305, 306, 307, 308, 401, 403, 404, 410, 411, 412, 413, 414]
LOCATIONS = ["教学楼302", "教学楼２０２", "教学楼101", "教学2号楼305", "教学楼303、304", "报告厅401", "教学楼"]
B_SCHEMA = "site string, day date, source string, row_no bigint, cells array<string>"
R_SCHEMA = "site string, day date, source string, read_ok boolean, detail string"


def registry(spark, sites=("A", "B", "C", "D", "E"), twice=None):
    rows = [(s, r, f"dev-{s}-{r}") for s in sites for r in REGISTERED]
    if twice:
        rows.append((twice[0], twice[1], f"dev-{twice[0]}-{twice[1]}-b"))
    return spark.createDataFrame(rows, "site string, room long, address string")


def tt(site, i, loc, status="已发布"):
    return (site, DAY, "timetable", i, ["2024-10-08", "1", "c", "k", "t", status, loc, None])


def duty(site, i, loc):
    return (site, DAY, "duty", i, ["10.08", "1", "c", "k", "t", "d", loc])


def tables(spark, bookings, reads, twice=None):
    b = spark.createDataFrame(bookings, B_SCHEMA)
    r = spark.createDataFrame(reads, R_SCHEMA)
    return operations_from(b, r, registry(spark, twice=twice))


def ok_reads(site):
    return [(site, DAY, "timetable", True, None), (site, DAY, "duty", True, None)]


def test_fixture_mismatch(spark):
    bookings = [tt("A", i, loc) for i, loc in enumerate(LOCATIONS)] + [duty("A", i, loc) for i, loc in enumerate(LOCATIONS)]
    bookings.append(tt("A", 99, "教学楼404", status="未发布"))
    t = tables(spark, bookings, ok_reads("A"))
    rec = t["room_reconciliation"].first()
    assert rec.status == "mismatch"
    assert rec.timetable_auto == [202, 302, 303] and rec.duty_auto == [202, 302, 303, 401]
    assert rec.only_timetable == [] and rec.only_duty == [401]
    ops = t["room_operations"].first()
    assert (ops.n_on, ops.n_off, ops.duty_manual) == (4, 20, [2, 101])
    split = {(r.source, r.room): r.kind for r in t["room_split"].collect()}
    assert split[("timetable", 101)] == "manual" and split[("duty", 2)] == "manual"
    alert = t["mismatch_alerts"].first()
    assert alert.subject == "课表不一致"
    assert alert.body == "校园{202, 302, 303}；\n文件{202, 302, 303, 401}"
    plan = t["power_on_plan"].collect()
    assert sorted(r.room for r in plan) == [202, 302, 303, 401] and {(r.o, r.v, r.id) for r in plan} == {("17", "1", "0")}
    off = t["power_off_plan"].collect()
    assert len(off) == 20 and {r.v for r in off} == {"0"}


def test_statuses(spark):
    bookings = [duty("C", 1, "教学楼101"), tt("C", 1, "教学楼102")]  # manual rooms only
    bookings += [duty("D", 1, "教学楼302")]
    reads = ok_reads("B") + ok_reads("C")
    reads += [("D", DAY, "timetable", False, "HTTP 502"), ("D", DAY, "duty", True, None)]
    reads += [("E", DAY, "timetable", False, "x"), ("E", DAY, "duty", False, "y")]
    t = tables(spark, bookings, reads)
    got = {r.site: r for r in t["room_reconciliation"].collect()}
    assert got["B"].status == "match" and got["B"].timetable_auto == [] and got["B"].duty_auto == []
    assert got["C"].status == "match"
    assert got["D"].status == "source_missing" and got["D"].timetable_auto is None and got["D"].only_duty is None
    assert got["E"].status == "source_missing"
    alerts = {r.site: r.body for r in t["mismatch_alerts"].collect()}
    assert set(alerts) == {"D", "E"}
    assert alerts["D"] == "校园[]；\n文件{302}" and alerts["E"] == "校园[]；\n文件[]"
    ops = {r.site: r for r in t["room_operations"].collect()}
    assert ops["E"].n_on == 0 and ops["E"].duty_manual is None and ops["E"].n_off == 20
    assert "set()" in [r.body for r in tables(spark, [duty("B", 1, "教学楼302")], ok_reads("B"))["mismatch_alerts"].collect()][0]


def test_room_listed_twice_gives_two_commands(spark):
    t = tables(spark, [duty("A", 1, "教学楼302")], ok_reads("A"), twice=("A", 302))
    assert t["power_on_plan"].count() == 2
    assert t["room_operations"].first().n_off == 21
    assert t["room_split"].count() == 1


def test_automatic_and_manual_partition_rooms(spark, sf001):
    from campusflow.plans import rooms

    split = rooms.room_split(spark, sf001)
    used = rooms.rooms_in_use(spark, sf001)
    assert split.count() == used.count()
    assert split.select("site", "day", "source", "room").subtract(used).count() == 0


def test_room_job_writes_tables(spark, sf001, scratch):
    from campusflow.plans.rooms import run_room_operations

    paths = run_room_operations(spark, sf001, scratch)
    assert set(paths) >= {"power_on_plan", "power_off_plan", "mismatch_alerts", "room_split", "room_operations"}
    assert spark.read.parquet(paths["power_off_plan"]).count() > 0


def test_alert_runs(spark):
    from campusflow.operators.rooms import alert_runs

    d = dt.date
    rows = [
        ("A", d(2024, 12, 27), "match"),
        ("A", d(2024, 12, 30), "mismatch"),
        ("A", d(2024, 12, 31), "source_missing"),
        # 2025-01-01 was not checked: the run goes on across the year boundary.
        ("A", d(2025, 1, 2), "mismatch"),
        ("A", d(2025, 1, 3), "match"),
        ("A", d(2025, 1, 6), "mismatch"),
        ("B", d(2025, 1, 6), "match"),
        ("B", d(2025, 1, 7), "match"),
        ("C", d(2025, 1, 7), "source_missing"),
    ]
    df = spark.createDataFrame(rows, "site string, day date, status string")
    got = sorted(tuple(r) for r in alert_runs(df).collect())
    assert got == [
        ("A", d(2024, 12, 30), d(2025, 1, 2), 3, 2, 1, 4),
        ("A", d(2025, 1, 6), d(2025, 1, 6), 1, 1, 0, 1),
        ("C", d(2025, 1, 7), d(2025, 1, 7), 1, 0, 1, 1),
    ]


def test_unbooked_power_on(spark):
    from campusflow.operators.rooms import unbooked_power_on

    bookings = [tt("A", i, loc) for i, loc in enumerate(LOCATIONS)] + [duty("A", i, loc) for i, loc in enumerate(LOCATIONS)]
    bookings += [duty("B", 1, "教学楼302"), tt("B", 1, "教学楼202")]
    reads = ok_reads("A") + [("B", DAY, "timetable", False, "timeout"), ("B", DAY, "duty", True, None)]
    t = tables(spark, bookings, reads)
    got = unbooked_power_on(t["power_on_plan"], t["room_split"], spark.createDataFrame(reads, R_SCHEMA)).collect()
    assert [(r.site, r.day, r.room, r.address) for r in got] == [("A", DAY, 401, "dev-A-401")]
