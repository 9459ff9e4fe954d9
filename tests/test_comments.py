"""Comment export on hand-made landed pages: gaps, bad items, caps, replies and the CSV."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
import re

from campusflow.operators.comments import comment_history, comment_terms, complete_crawls, parsed_pages
from campusflow.plans.comments import comment_tables
from campusflow.sinks.files import COMMENT_RECORD, CSV_OPTIONS, read_comments_csv, write_comments_csv

T0 = dt.datetime(2024, 9, 1)
LOOKUP = "bvid string, fetched_at timestamp, body string"
PAGE = "oid long, page int, fetched_at timestamp, body string"
REPLY = "oid long, root long, page int, fetched_at timestamp, body string"


def item(rpid, count=0, like=1, ctime=1700000000, user="u", msg="m"):
    return {"rpid": rpid, "count": count, "like": like, "ctime": ctime, "member": {"uname": user}, "content": {"message": msg}}


def page_body(items):
    return json.dumps({"code": 0, "data": {"replies": items}}, ensure_ascii=False)


def video(bvid, aid):
    return (bvid, T0, json.dumps({"code": 0, "message": "0", "data": {"aid": aid}}))


def build(spark, lookups, pages, replies=(), cap=10_000):
    return comment_tables(
        spark.createDataFrame(lookups, LOOKUP),
        spark.createDataFrame(pages, PAGE),
        spark.createDataFrame(list(replies), REPLY),
        cap=cap,
    )


def full(oid, p, n, start=0):
    return (oid, p, T0, page_body([item(oid * 1000 + start + i) for i in range(n)]))


def test_video_resolution(spark):
    lookups = [
        video("BVok", 7),
        ("BV404", T0, json.dumps({"code": -404, "message": "啥都木有"})),
        ("BV412", T0, json.dumps({"code": -412})),
        ("BVzero", T0, json.dumps({"code": 0, "data": {"aid": 0}})),
        ("BVbad", T0, '{"code": 0, "data": {"ai'),
        ("BVtwice", T0, json.dumps({"code": -1, "message": "old"})),
        ("BVtwice", T0 + dt.timedelta(days=1), json.dumps({"code": 0, "data": {"aid": 8}})),
    ]
    got = {r.bvid: (r.status, r.oid, r.message) for r in build(spark, lookups, [])["video_resolution"].collect()}
    assert got == {
        "BVok": ("ok", 7, None),
        "BV404": ("api_error", None, "啥都木有"),
        "BV412": ("api_error", None, "未知错误"),
        "BVzero": ("zero_id", None, None),
        "BVbad": ("bad_json", None, None),
        "BVtwice": ("ok", 8, None),
    }


def test_gap_stops_the_crawl(spark):
    pages = [full(1, 1, 20), full(1, 2, 20), full(1, 3, 0), full(1, 4, 20)]
    t = build(spark, [video("a", 1)], pages)
    assert t["root_comments"].count() == 40
    totals = t["comment_totals"].first()
    assert (totals.pages, totals.comments, totals.stop) == (2, 40, "empty")


def test_missing_page_and_bad_item(spark):
    bad = [item(1002), {"rpid": 1003, "count": 0, "like": 1, "ctime": 1, "content": {"message": "x"}}]
    pages = [full(1, 1, 20), (1, 2, T0, page_body(bad)), full(2, 1, 5), full(2, 3, 5)]
    t = build(spark, [video("a", 1), video("b", 2)], pages)
    stops = {r.oid: (r.pages, r.stop) for r in t["comment_totals"].collect()}
    assert stops == {1: (1, "bad_item"), 2: (1, "missing")}
    status = {(r.oid, r.page): r.status for r in t["page_validity"].collect()}
    assert status[(1, 2)] == "bad_item"


def test_cap_keeps_pages_whole(spark):
    pages = [full(1, p, 20, start=p * 100) for p in (1, 2, 3)]
    t = build(spark, [video("a", 1)], pages, cap=30)
    run = t["crawl_page_run"].orderBy("page").collect()
    assert [(r.page, r.n, r.running_total) for r in run] == [(1, 20, 20), (2, 20, 40)]
    assert t["comment_totals"].first().stop == "cap"


def test_newest_fetch_wins_and_landing_order_does_not_matter(spark):
    old = (1, 1, T0, page_body([item(1, user="old")]))
    new = (1, 1, T0 + dt.timedelta(hours=1), page_body([item(1, user="new")]))
    for pages in ([old, new], [new, old, new]):
        users = [r.user for r in build(spark, [video("a", 1)], pages)["root_comments"].collect()]
        assert users == ["new"]


def test_replies(spark):
    roots = [item(11, count=0), item(12, count=25), item(13, count=2), item(14, count=3), item(15, count=1)]
    pages = [(1, 1, T0, page_body(roots))]
    replies = [
        (1, 11, 1, T0, page_body([item(0, user="ignored")])),
        (1, 12, 1, T0, page_body([item(0, user=f"r{i}", ctime=1700000000 + i) for i in range(20)])),
        (1, 12, 2, T0, page_body([item(0, user="page2")])),
        (1, 13, 1, T0, json.dumps({"code": -412, "data": None})),
        (1, 15, 1, T0, page_body([item(0, user="only")])),
    ]
    t = build(spark, [video("a", 1)], pages, replies)
    threads = {r.rpid: r for r in t["comment_threads"].collect()}
    assert threads[11].sub_comments == [] and threads[11].reply_count == 0
    assert threads[12].reply_count == 20 and threads[12].sub_comments[0].user == "r0"
    assert threads[12].sub_comments[0].time == "2023-11-15 06:13:20"
    assert threads[13].sub_comments == [] and threads[14].sub_comments == []
    assert threads[15].reply_count == 1
    from campusflow.operators.comments import reply_truncation

    reasons = {r.rpid: r.reason for r in reply_truncation(t["thread_rows"]).collect()}
    assert reasons == {12: "cut_at_20", 13: "bad_reply_page", 14: "no_reply_page"}


# Made-up comment texts that CSV writers and readers tend to change.
AWKWARD = [' 第一, "引号"\n第二行 😀 ', "", '"', '""', "\\", 'back\\"slash', "\r\nx\r", "\t tab", ",", "a\\", "\ufeff", "=1+1", "null", "\n"]


def test_csv_files_give_back_every_text_and_never_mix_videos(spark, scratch):
    rows = [
        (oid, page, pos, text, text, page * pos, "2024-10-01 08:00:00", 1, [(text, text, pos, "t")] if pos % 2 else [])
        for oid in (7, 8, 9)
        for page in range(1, 30 if oid == 8 else 3)
        for pos, text in enumerate(AWKWARD, start=1)
    ]
    schema = (
        "oid long, page int, pos int, user string, content string, like_count long, time string, reply_count int, "
        "sub_comments array<struct<user:string,content:string,like_count:long,time:string>>"
    )
    threads = spark.createDataFrame(rows, schema).repartition(5)
    for _ in range(2):
        write_comments_csv(threads, f"{scratch}/out")
    found = [tuple(r) for r in read_comments_csv(spark, f"{scratch}/out").collect()]
    record = lambda r: (r[0], *r[3:8], [dict(zip(("user", "content", "like_count", "time"), reply)) for reply in r[8]])
    parsed = [(*r[:6], json.loads(r[6])) for r in found]
    assert sorted(parsed, key=repr) == sorted(map(record, rows), key=repr)

    files = sorted(glob.glob(f"{scratch}/out/oid=*/part-*"))
    assert all(open(f, encoding="utf-8").read().startswith("\ufeff") for f in files)
    assert len({os.path.dirname(f) for f in files}) == 3
    in_order = [spark.read.schema(COMMENT_RECORD).options(**CSV_OPTIONS, multiLine=True).csv(f).collect() for f in files if "oid=8" in f]
    assert [r.like_count for part in in_order for r in part] == [r[5] for r in rows if r[0] == 8]


def test_terms_equal_a_plain_count(spark):
    texts = [(1, "讲得好, Nice nice"), (1, "讲得"), (1, None), (2, "NICE 好a好好好"), (2, ""), (3, "…！é"), (4, "x1-x1 ß K")]
    found = {(r.oid, r.term): (r.n_texts, r.n_videos, round(r.score, 9)) for r in comment_terms(spark.createDataFrame(texts, "oid long, text string").where("text IS NOT NULL")).collect()}
    terms = {}
    for oid, text in texts:
        own = {w.lower() for w in re.findall("[A-Za-z0-9]+", text or "")}
        own |= {m for m in re.findall("(?=([\u4e00-\u9fff]{2}))", text or "")}
        for term in own:
            terms.setdefault(term, []).append(oid)
    expected = {
        (oid, term): (oids.count(oid), len(set(oids)), round(oids.count(oid) * math.log(1 + 4 / len(set(oids))), 9))
        for term, oids in terms.items()
        for oid in oids
    }
    assert found == expected and ("讲得" in terms and "好好" in terms and "好a" not in terms)


def test_approximations_within_bounds(spark, sf001):
    from campusflow.plans import comments as P

    exact = {r.oid: r for r in P.comment_totals(spark, sf001).collect()}
    approx = {r.oid: r for r in P.approx_commenter_count(spark, sf001).collect()}
    counts = {}
    for r in P.commenter_counts(spark, sf001).collect():
        counts[r.oid] = counts.get(r.oid, 0) + 1
    assert set(approx) == set(exact)
    for oid, r in approx.items():
        assert r.n_items == exact[oid].comments + exact[oid].replies
        want = counts.get(oid, 0)
        assert (want == 0 and r.approx_users == 0) or abs(r.approx_users - want) <= 0.05 * want
    likes = {}
    for r in P.root_comments(spark, sf001).collect():
        likes.setdefault(r.oid, []).append(r.like_count)
    for r in P.approx_like_quantiles(spark, sf001).collect():
        values = sorted(likes[r.oid])
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_rerun_after_new_pages_land_sees_them(spark, scratch):
    """A second run in the same session over a folder that gained files reads the new rows."""
    from campusflow.plans.comments import comment_totals

    spark.createDataFrame([video("BV1", 5)], LOOKUP).write.parquet(f"{scratch}/video_lookups.parquet")
    spark.createDataFrame([], REPLY).write.parquet(f"{scratch}/reply_pages.parquet")
    pages = f"{scratch}/comment_pages.parquet"
    spark.createDataFrame([full(5, 1, 20)], PAGE).write.parquet(pages)
    first = {r.oid: r.comments for r in comment_totals(spark, scratch).collect()}
    spark.createDataFrame([full(5, 2, 7, start=20)], PAGE).write.mode("append").parquet(pages)
    second = {r.oid: r.comments for r in comment_totals(spark, scratch).collect()}
    assert first == {5: 20} and second == {5: 27}


def crawl_rows(oid, day, *pages):
    """Landed pages of one made-up crawl; each page is a list of (rpid, text), None where it never landed."""
    at = T0 + dt.timedelta(days=day)
    for number, texts in enumerate(pages, 1):
        if texts is not None:
            items = [
                {"rpid": r, "count": 0, "like": day, "ctime": 1, "member": {"uname": "u"}, "content": {"message": m}} for r, m in texts
            ]
            yield (oid, at, number, at, json.dumps({"code": 0, "data": {"replies": items}}))


def test_comment_history_edits_and_gaps(spark):
    keys = ("oid", "crawl_at", "page")
    rows = [
        *crawl_rows(1, 1, [(1, "a"), (2, "b")], []),
        *crawl_rows(1, 2, [(1, "a")], None, []),  # a page is missing: the crawl says nothing about comment 2
        *crawl_rows(1, 3, [(3, "c"), (1, "old")], [(1, "a"), (2, "B")], [], [(9, "after the end")]),
        *crawl_rows(1, 4, []),
        *crawl_rows(1, 5, [(1, "a")], []),
        *crawl_rows(2, 1, [(1, "never complete")]),
    ]
    want = [
        (1, 1, 1, 4, "a", 2, 3, "gone"),
        (1, 1, 5, None, "a", 1, 5, None),
        (1, 2, 1, 3, "b", 1, 1, "edited"),
        (1, 2, 3, 4, "B", 1, 3, "gone"),
        (1, 3, 3, 4, "c", 1, 3, "gone"),
    ]
    schema = "oid long, crawl_at timestamp, page int, fetched_at timestamp, body string"
    for landed in (rows, rows[::-1] + rows[:3]):  # in any order, and with copies
        parsed = parsed_pages(spark.createDataFrame(landed, schema), keys)
        found = comment_history(parsed, complete_crawls(parsed)).collect()
        day = lambda t: t and (t - T0).days
        assert sorted((r[0], r[1], day(r[2]), day(r[3]), *r[4:]) for r in found) == sorted(want, key=lambda r: r[:3])
    nothing = parsed_pages(spark.createDataFrame([], schema), keys)
    assert comment_history(nothing, complete_crawls(nothing)).count() == 0
