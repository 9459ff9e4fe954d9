"""Log pipeline on small hand-made rows: merge by name, copies, windows, report lines."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from campusflow.operators import logs as L
from campusflow.plans.logs import approx_window_users, run_login_analysis
from campusflow.sinks.merged_log import add_to_merged_log, read_merged_log, write_merged_log
from campusflow.sources.tables import read_table

SCHEMA = "site string, day date, path string, row_no bigint, landed_at timestamp, header array<string>, cells array<string>"
D1, D2 = dt.date(2025, 1, 12), dt.date(2025, 1, 13)
T = dt.datetime(2025, 1, 14, 1, 0)


def rows(spark, extra=()):
    data = [
        ("S1", D1, "s/day1.xlsx", 1, T, ["id", "user"], ["1", "ann"]),
        ("S1", D1, "s/day1.xlsx", 2, T, ["id", "user"], ["2", "bo"]),
        ("S1", D1, "s/day1.xlsx", 3, T, ["id", "user"], ["3", "ann"]),
        ("S1", D2, "s/day2.xlsx", 1, T, ["user", "id", "note"], ["bo", "1", None]),
        ("S1", D2, "s/day2.xlsx", 2, T, ["user", "id", "note"], [None, "2", "x"]),
        ("S1", D2, "s/day2.xlsx", 3, T, ["user", "id", "note"], ["cy", "3", None]),
        *extra,
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_merged_layout_and_counts(spark):
    df = rows(spark)
    layout = L.merged_layout(df)
    assert [(r.position, r.name) for r in layout.orderBy("position").collect()] == [(0, "id"), (1, "user"), (2, "note")]
    users = L.with_user_by_position(df, layout, 1)
    counts = {r.user: r.n for r in L.login_counts(users).collect()}
    assert counts == {"ann": 2, "bo": 2, "cy": 1}
    t = L.totals_per_site(users).first()
    assert (t.total_rows, t.null_users, t.distinct_users) == (6, 1, 3)


def test_copies_count_once_reexports_again(spark):
    copy = ("S1", D1, "s/day1.xlsx", 1, T, ["id", "user"], ["1", "ann"])
    reexport = ("S1", D1, "s/day1(1).xlsx", 1, T, ["id", "user"], ["1", "ann"])
    df = rows(spark, [copy, reexport])
    counts = {r.user: r.n for r in L.login_counts(L.with_user_by_position(df, L.merged_layout(df), 1)).collect()}
    assert counts == {"ann": 3, "bo": 2, "cy": 1}


def test_case_and_width_make_different_users(spark):
    extra = [("S1", D1, "s/day1.xlsx", i, T, ["id", "user"], [str(i), u]) for i, u in [(4, "admin"), (5, "Admin"), (6, "ａｄｍｉｎ"), (7, "admin ")]]
    df = rows(spark, extra)
    counts = {r.user: r.n for r in L.login_counts(L.with_user_by_position(df, L.merged_layout(df), 1)).collect()}
    assert counts["admin"] == 1 and counts["Admin"] == 1 and counts["ａｄｍｉｎ"] == 1 and counts["admin "] == 1


def test_first_file_decides_position(spark):
    """When the first file by path has the user first, merged column 1 is another field."""
    df = spark.createDataFrame(
        [("S2", D1, "a.xlsx", 1, T, ["用户名", "序号"], ["u1", "7"]), ("S2", D1, "b.xlsx", 1, T, ["序号", "用户名"], ["8", "u2"])],
        SCHEMA,
    )
    counts = {r.user: r.n for r in L.login_counts(L.with_user_by_position(df, L.merged_layout(df), 1)).collect()}
    assert counts == {"7": 1, "8": 1}


def test_window_excludes_as_of(spark):
    df = rows(spark)
    kept = L.trailing_days(df, dt.date(2025, 1, 13), 10).select("day").distinct().collect()
    assert [r.day for r in kept] == [D1]


def test_report_lines(spark):
    df = rows(spark)
    users = L.with_user_by_position(df, L.merged_layout(df), 1)
    lines = [r.line for r in L.report_lines(L.login_counts(users), L.totals_per_site(users)).orderBy("line_no").collect()]
    assert lines == ["总数据行数: 6", "登录涉及人数： 3", "", "ann 出现次数: 2", "bo 出现次数: 2", "cy 出现次数: 1"]


def test_time_check(spark):
    hdr = ["用户名", "操作时间"]
    data = [
        ("S", D1, "p", 1, T, hdr, ["a", "2025-01-12 08:00:00"]),
        ("S", D1, "p", 2, T, hdr, ["a", "2025/1/11 23:59"]),
        ("S", D1, "p", 3, T, hdr, ["a", "2025-02-30 08:00:00"]),
        ("S", D1, "p", 4, T, hdr, ["a", None]),
        ("S", D1, "p", 5, T, hdr, ["a", "2025-01/12 08:00"]),
        ("S", D1, "p", 5, T, hdr, ["a", "2025-01/12 08:00"]),
    ]
    r = L.time_check(spark.createDataFrame(data, SCHEMA)).first()
    assert (r.n_rows, r.unreadable, r.other_day) == (5, 3, 1)


def test_late_files(spark):
    files = spark.createDataFrame(
        [("p1", "S", D1, dt.datetime(2025, 1, 13, 23, 0)), ("p2", "S", D1, dt.datetime(2025, 1, 14, 0, 0)), ("p3", "S", D1, dt.datetime(2025, 1, 19, 5, 0))],
        "path string, site string, day date, landed_at timestamp",
    )
    got = {r.path: (r.days_late, r.first_window_end, r.last_window_end) for r in L.late_files(files).collect()}
    assert got == {"p2": (1, dt.date(2025, 1, 13), dt.date(2025, 1, 22)), "p3": (6, dt.date(2025, 1, 13), dt.date(2025, 1, 22))}


def test_login_job_writes_and_reruns(spark, sf001, scratch):
    first = run_login_analysis(spark, sf001, scratch)
    merged = spark.read.parquet(first["merged_log"])
    n1 = merged.count()
    run_login_analysis(spark, sf001, scratch)
    assert spark.read.parquet(first["merged_log"]).count() == n1
    assert {"site", "day"} <= set(merged.columns)
    report = spark.read.text(first["login_report"]).collect()
    assert report and report[0].value.startswith("总数据行数: ")


def test_sessions_equal_a_plain_loop(spark):
    """Rows that meet the pause exactly, cross midnight or whole days, repeat, or lack a user or time."""
    pause, start = dt.timedelta(minutes=30), dt.datetime(2024, 12, 30, 20)
    steps = random.Random(3)
    times = {"ann": [], "bo": [], None: []}
    for user, found in times.items():
        at = start
        for _ in range(400):
            at += dt.timedelta(seconds=steps.choice([0, 60, 1799, 1800, 1801, 9000, 90_000 if steps.random() < 0.1 else 1700]))
            found.append(at)
    times["all day"] = [start + i * pause for i in range(200)]  # one session over four midnights
    rows = [("S", user, "p", f"{user}{i}", ts) for user, found in times.items() for i, ts in enumerate(found)]
    rows += [rows[0], ("S", "ann", "p", "x", None), ("T", "ann", "p", "y", start)]
    table = spark.createDataFrame(rows, "site string, user string, path string, row_no string, ts timestamp_ntz").repartition(5)
    expected = [("T", "ann", start, start, 1)]
    for user in ("ann", "bo", "all day"):
        session = None
        for ts in times[user]:
            if session and ts - session[3] <= pause:
                session[3], session[4] = ts, session[4] + 1
            else:
                session = ["S", user, ts, ts, 1]
                expected.append(session)
    assert sorted(map(tuple, L.login_sessions(table, pause).collect())) == sorted(map(tuple, expected))


def test_missing_days_fill_the_span(spark):
    day = lambda d: dt.date(2024, 10, d)
    rows = [("A", day(3)), ("A", day(3)), ("A", day(6)), ("B", day(1)), ("B", day(10)), ("C", day(20)), ("D", day(5))]
    found = L.missing_days(spark.createDataFrame(rows, "site string, day date"), day(1), day(10)).collect()
    assert sorted((r.site, r.first_day.day, r.last_day.day, r.days) for r in found) == [
        ("A", 1, 2, 2), ("A", 4, 5, 2), ("A", 7, 10, 4), ("B", 2, 9, 8), ("C", 1, 10, 10), ("D", 1, 4, 4), ("D", 6, 10, 5),
    ]


def test_stored_merged_log_keeps_one_width(spark, scratch):
    """Days stored before a column was known are read back with it, and a rerun changes nothing."""
    path = f"{scratch}/merged"
    first = spark.createDataFrame([("S", D1, "b.xlsx", 1, T, ["id", "user"], ["1", "ann"])] * 2, SCHEMA)
    later = spark.createDataFrame([("S", D1 + dt.timedelta(days=1), "a.xlsx", 1, T, ["room", "user"], ["302", "bo"])], SCHEMA)
    write_merged_log(first, path)
    assert [r.cells for r in read_merged_log(spark, path).collect()] == [["1", "ann"]]
    for rows in (later, first, later):
        write_merged_log(rows, path)
        found = {r.path: r.cells for r in read_merged_log(spark, path).collect()}
        # a.xlsx sorts first, so its columns lead.
        assert found == {"a.xlsx": ["302", "bo", None], "b.xlsx": [None, "ann", "1"]}


def test_rows_added_in_any_order_give_one_merged_log(spark, sf001, scratch):
    rows = read_table(spark, sf001, "log_rows")
    site = rows.agg({"site": "min"}).first()[0]
    rows = rows.where(rows["site"] == site)
    parts = [rows.where(f"pmod(hash(path, row_no), 3) = {i}") for i in range(3)]
    for part in (parts[2], parts[0], parts[2], parts[1]):
        add_to_merged_log(part, f"{scratch}/log")
    expected = L.aligned_rows(rows, L.merged_layout(rows))
    found = read_merged_log(spark, f"{scratch}/log")
    assert sorted(map(repr, found.select(expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_adding_rows_leaves_stored_files_and_shares_them_between_sites(spark, scratch):
    path = f"{scratch}/log"
    rows = lambda file: [(f"S{i:03d}", D1, f"{i}/{file}", 1, T, ["id", "user"], ["1", "ann"]) for i in range(300)]
    add_to_merged_log(spark.createDataFrame(rows("a"), SCHEMA), path)
    before = {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}
    assert len(before) < 50
    add_to_merged_log(spark.createDataFrame(rows("b") + rows("a"), SCHEMA), path)
    assert before.items() <= {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}.items()
    assert read_merged_log(spark, path).count() == 600


@pytest.mark.parametrize("first, second", [(write_merged_log, add_to_merged_log), (add_to_merged_log, write_merged_log)])
def test_days_can_be_added_to_and_replaced_in_one_table(spark, scratch, first, second):
    path = f"{scratch}/log"
    row = lambda site, file: (site, D1, file, 1, T, ["user"], [file])
    first(spark.createDataFrame([row("A", "a1"), row("B", "b1")], SCHEMA), path)
    second(spark.createDataFrame([row("A", "a2")], SCHEMA), path)
    kept = ["a1"] if second is add_to_merged_log else []
    assert sorted(r.path for r in read_merged_log(spark, path).collect()) == [*kept, "a2", "b1"]


def tasks_of(df):
    """Among how many tasks the rows of ``df`` are spread."""
    return df.select(F.spark_partition_id()).distinct().count()


def test_rows_are_compared_in_many_small_parts(spark):
    table = spark.createDataFrame([("S1", D1, f"{i}.xlsx", 1, T, ["id"], ["1"]) for i in range(100)] * 2, SCHEMA)
    once = L.landed_once(table)
    assert tasks_of(once) == 4 and once.count() == 100


def test_sessions_of_many_users_are_spread_over_tasks(spark):
    row = lambda i: ("S1", f"user{i}", "a.xlsx", i, dt.datetime(2025, 1, 12, 8))
    users = spark.createDataFrame([row(i) for i in range(100)], "site string, user string, path string, row_no long, ts timestamp_ntz")
    assert tasks_of(L.login_sessions(users)) == 4


def test_layout_reduces_rows_to_headers_before_sorting(spark, capsys):
    L.merged_layout(rows(spark)).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Sort" in line or "Aggregate" in line]
    assert "HashAggregate" in steps[-1]


def test_window_users_stay_close_to_exact_counts(spark, sf001):
    exact = {}
    for r in L.with_user_by_header(read_table(spark, sf001, "log_rows")).select("site", "day", "user").distinct().collect():
        for ahead in range(1, 11):
            days, users = exact.setdefault((r.site, r.day + dt.timedelta(days=ahead)), (set(), set()))
            days.add(r.day)
            users.update([r.user] if r.user is not None else [])
    found = {(r.site, r.window_end): r for r in approx_window_users(spark, sf001).collect()}
    assert set(found) == set(exact)
    for key, (days, users) in exact.items():
        assert found[key].n_days == len(days) and abs(found[key].approx_users - len(users)) <= 0.05 * len(users)
