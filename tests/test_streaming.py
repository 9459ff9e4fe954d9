"""Streams equal batch: arrival out of order, replays, and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from campusflow.operators.logs import USER_HEADER
from campusflow.plans.comments import comment_tables
from campusflow.plans.rooms import room_reconciliation
from campusflow.sources.tables import read_table
from campusflow.streaming import comments as SC
from campusflow.streaming import logins as SL
from campusflow.streaming import rooms as SR

LOG = "site string, day date, path string, sheet string, row_no bigint, landed_at timestamp, header array<string>, cells array<string>"


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def log_row(day, path, row_no, user, landed):
    return ("S", day, path, "Sheet1", row_no, landed, ["序号", USER_HEADER], [str(row_no), user])


def test_login_stream_restart_late_file_and_copies(spark, scratch):
    d = dt.date(2025, 1, 1)
    waves = [
        [log_row(d + dt.timedelta(days=i), f"f{i}", 1, "ann", dt.datetime(2025, 1, 2 + i)) for i in range(5)],
        [log_row(d + dt.timedelta(days=7), "f7", 1, "bo", dt.datetime(2025, 1, 9))],
        # a file landing five days late, and a copy of an earlier file landing again
        [log_row(d + dt.timedelta(days=2), "f2b", 1, "cy", dt.datetime(2025, 1, 10)), log_row(d, "f0", 1, "ann", dt.datetime(2025, 1, 10))],
    ]
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for rows in waves[:2]:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(landing)
    SL.run_login_counts(spark, landing, out, ck)
    spark.createDataFrame(waves[2], LOG).coalesce(1).write.mode("append").parquet(landing)
    got = SL.run_login_counts(spark, landing, out, ck)  # restart from the checkpoint
    everything = spark.createDataFrame([r for w in waves for r in w], LOG)
    assert sorted_rows(got) == sorted_rows(SL.batch_window_counts(everything).select(*got.columns))
    ann = {r.window_end: r.n for r in got.where(F.col("user") == "ann").collect()}
    assert ann[dt.date(2025, 1, 2)] == 1 and ann[dt.date(2025, 1, 6)] == 5


def test_login_stream_reads_only_what_came_after_the_whole_table(spark, scratch):
    day = dt.date(2025, 1, 1)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [log_row(day + dt.timedelta(days=i), f"f{i}", 1, "ann" if i % 2 else "bo", dt.datetime(2025, 1, 2 + i)) for i in range(6)]
    for row in rows:
        spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(landing)
    got = SL.run_login_counts(spark, landing, out, f"{scratch}/ck", compact_every=2)
    want = SL.batch_window_counts(spark.createDataFrame(rows, LOG)).select(*got.columns)
    assert sorted_rows(got) == sorted_rows(want)
    read = {re.search(r"(whole|updates)/batch_id=(\d+)", name).groups() for name in got.inputFiles()}
    newest = max(int(i) for kind, i in read if kind == "whole")
    assert newest >= 5 and all(int(i) > newest for kind, i in read if kind == "updates")
    # A replay of the batch that wrote the newest one starts from the table before it.
    assert sorted_rows(SL.current_counts(spark, out, before=newest)) == sorted_rows(want)


def test_login_stream_stores_one_count_per_day_not_per_window(spark, scratch):
    day = dt.date(2025, 1, 1)
    rows = [log_row(day + dt.timedelta(days=i), f"f{i}", 1, "ann", dt.datetime(2025, 1, 9)) for i in range(5)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{scratch}/landing")
    got = SL.run_login_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out/updates").count() == 5
    assert sorted_rows(got) == sorted_rows(SL.batch_window_counts(spark.createDataFrame(rows, LOG)).select(*got.columns))


def test_login_stream_matches_batch_on_table(spark, sf001, scratch):
    rows = read_table(spark, sf001, "log_rows").where(F.col("site") == "S00000")
    landing = f"{scratch}/landing"
    for k in range(3):  # newest landings first: arrival order must not matter within the lateness
        rows.where(F.dayofmonth("landed_at") % 3 == 2 - k).coalesce(1).write.mode("append").parquet(landing)
    got = SL.run_login_counts(spark, landing, f"{scratch}/out", f"{scratch}/ck", lateness="400 days")
    assert sorted_rows(got) == sorted_rows(SL.batch_window_counts(rows).select(*got.columns))


def test_room_stream_out_of_order_with_replay(spark, sf001, scratch):
    reads = read_table(spark, sf001, "source_reads")
    bookings = read_table(spark, sf001, "room_bookings")
    registry = read_table(spark, sf001, "room_registry")
    rdir, bdir = f"{scratch}/reads", f"{scratch}/bookings"
    bookings.where(F.month("day") >= 11).coalesce(1).write.mode("append").parquet(bdir)
    reads.coalesce(1).write.mode("append").parquet(rdir)
    SR.run_room_checks(spark, rdir, bdir, registry, f"{scratch}/out", f"{scratch}/ck")
    bookings.where(F.month("day") < 11).coalesce(1).write.mode("append").parquet(bdir)
    reads.where(F.month("day") == 12).coalesce(1).write.mode("append").parquet(rdir)  # replayed reads
    got = SR.run_room_checks(spark, rdir, bdir, registry, f"{scratch}/out", f"{scratch}/ck")
    want = room_reconciliation(spark, sf001)
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)
    plans = spark.read.parquet(f"{scratch}/out/power_off_plan")
    assert plans.count() == plans.dropDuplicates(["site", "day", "room", "address"]).count()


def test_comment_stream_any_order_and_replays(spark, sf001, scratch):
    pages = read_table(spark, sf001, "comment_pages")
    replies = read_table(spark, sf001, "reply_pages")
    lookups = read_table(spark, sf001, "video_lookups")
    pdir, rdir = f"{scratch}/pages", f"{scratch}/replies"
    pages.where(F.col("page") % 2 == 0).coalesce(1).write.mode("append").parquet(pdir)
    replies.coalesce(1).write.mode("append").parquet(rdir)
    SC.run_comment_threads(spark, pdir, rdir, lookups, f"{scratch}/out", f"{scratch}/ck")
    pages.where(F.col("page") % 2 == 1).coalesce(1).write.mode("append").parquet(pdir)
    pages.where(F.col("page") < 3).coalesce(1).write.mode("append").parquet(pdir)  # replayed pages
    got = SC.run_comment_threads(spark, pdir, rdir, lookups, f"{scratch}/out", f"{scratch}/ck")
    want = comment_tables(lookups, pages, replies)["comment_threads"]
    assert sorted_rows(got) == sorted_rows(want.select(*got.columns))


def test_comment_stream_clears_a_bucket_that_lost_its_threads(spark, scratch):
    lookups = spark.createDataFrame([("BVa", dt.datetime(2024, 9, 1), json.dumps({"code": 0, "data": {"aid": 5}}))], "bvid string, fetched_at timestamp, body string")
    item = {"rpid": 1, "count": 0, "like": 1, "ctime": 1, "member": {"uname": "u"}, "content": {"message": "m"}}
    good = (5, 1, dt.datetime(2024, 9, 2), json.dumps({"code": 0, "data": {"replies": [item]}}))
    newer_bad = (5, 1, dt.datetime(2024, 9, 3), json.dumps({"code": 0, "data": None}))
    schema = "oid long, page int, fetched_at timestamp, body string"
    pdir, rdir = f"{scratch}/pages", f"{scratch}/replies"
    spark.createDataFrame([], "oid long, root long, page int, fetched_at timestamp, body string").write.parquet(rdir)
    spark.createDataFrame([good], schema).write.mode("append").parquet(pdir)
    assert SC.run_comment_threads(spark, pdir, rdir, lookups, f"{scratch}/out", f"{scratch}/ck").count() == 1
    spark.createDataFrame([newer_bad], schema).write.mode("append").parquet(pdir)
    assert SC.run_comment_threads(spark, pdir, rdir, lookups, f"{scratch}/out", f"{scratch}/ck").count() == 0
