"""The skew-safe paths give the plain answer: blocked scans, the gap join, bucketed
conflicts, and results that do not depend on partitioning.  Plan checks too."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from campusflow.operators.common import blocked_fill_forward, blocked_running_sum
from campusflow.operators.logs import frequency_ranks
from campusflow.operators.timetable import schedule_conflicts


def test_blocked_scans_equal_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for key in range(3):
        for order in rng.sample(range(1, 400), 120 if key else 5):
            rows.append((key, order, rng.choice([None, None, rng.randint(1, 9)])))
    df = spark.createDataFrame(rows, "k int, o int, v int")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("s", F.sum(F.coalesce("v", F.lit(0))).over(w)).withColumn("f", F.last("v", True).over(w))
    for block in (1, 7, 1000):
        b = F.floor(F.col("o") / block)
        summed = blocked_running_sum(df.withColumn("v0", F.coalesce("v", F.lit(0))), ["k"], b, ["o"], "v0", "s")
        filled = blocked_fill_forward(df, ["k"], b, ["o"], "v", "f")
        got_s = {(r.k, r.o): r.s for r in summed.collect()}
        got_f = {(r.k, r.o): r.f for r in filled.collect()}
        for r in plain.collect():
            assert got_s[(r.k, r.o)] == r.s and got_f[(r.k, r.o)] == r.f


def test_frequency_ranks_equal_plain_row_number(spark):
    rng = random.Random(11)
    rows = [("hot", f"u{i:04d}", rng.choice([1, 1, 1, 2, 3])) for i in range(600)]
    rows += [("small", name, n) for name, n in [("b", 2), ("a", 2), ("é", 5), ("Z", 1), ("", 2)]]
    rows += [("one", "x", 4)]
    df = spark.createDataFrame(rows, "site string, user string, n long")
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("site").orderBy(F.desc("n"), "user")))
    want = {(r.site, r.user): r.rank for r in plain.collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {(r.site, r.user): r["rank"] for r in frequency_ranks(df).collect()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.catalog.clearCache()


def test_conflicts_do_not_depend_on_bucket_size(spark, sf001):
    from campusflow.plans.timetable import timetable_import

    lessons = timetable_import(spark, sf001)
    results = [sorted(tuple(r) for r in schedule_conflicts(lessons, m).collect()) for m in (15, 60, 24 * 60)]
    assert results[0] == results[1] == results[2]


def test_conflicts_brute_force(spark):
    import datetime as dt

    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = [
        ("d1", 1, 1, "甲", t, t + dt.timedelta(hours=2)),
        ("d1", 1, 2, "甲", t + dt.timedelta(hours=2), t + dt.timedelta(hours=3)),  # touches: no overlap
        ("d2", 1, 1, "甲", t + dt.timedelta(minutes=30), t + dt.timedelta(minutes=40)),
        ("d2", 1, 2, "乙", t, t + dt.timedelta(hours=5)),
        ("d3", 1, 1, "甲", t + dt.timedelta(hours=1), t + dt.timedelta(minutes=61)),
        ("d3", 1, 2, "", t, t + dt.timedelta(hours=5)),
        ("d3", 1, 3, "甲", t + dt.timedelta(hours=1), t),  # ends before it starts: ignored
    ]
    df = spark.createDataFrame(rows, "doc string, table_no int, row_no int, teacher string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = sorted((r.doc_a, r.row_no_a, r.doc_b, r.row_no_b) for r in schedule_conflicts(df, 60).collect())
    want = []
    valid = [r for r in rows if r[3] and r[5] > r[4]]
    for a in valid:
        for b in valid:
            if a[3] == b[3] and (a[0], a[1], a[2]) < (b[0], b[1], b[2]) and a[4] < b[5] and b[4] < a[5]:
                want.append((a[0], a[2], b[0], b[2]))
    assert got == sorted(want) and len(want) == 2


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from campusflow.operators import logs as L
    from campusflow.plans import comments as C
    from campusflow.sources.tables import read_table

    rows = read_table(spark, sf001, "log_rows")
    base = sorted(tuple(r) for r in L.login_counts(L.with_user_by_position(rows, L.merged_layout(rows), 1)).collect())
    shuffled = rows.repartition(7, "row_no")
    again = sorted(tuple(r) for r in L.login_counts(L.with_user_by_position(shuffled, L.merged_layout(shuffled), 1)).collect())
    assert base == again
    one = sorted(tuple(r) for r in C.crawl_page_run(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert sorted(tuple(r) for r in C.crawl_page_run(spark, sf001).collect()) == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, sf001):
    from campusflow.plans import comments, logs, rooms, timetable

    for df in [logs.login_activity(spark, sf001), rooms.room_operations(spark, sf001), timetable.timetable_import(spark, sf001), comments.comment_threads(spark, sf001)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    plan = plan_of(logs.login_activity(spark, sf001))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-01-10), LessThan(day,2025-01-20)]" in plan
