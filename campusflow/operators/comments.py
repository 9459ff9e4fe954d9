"""Operators of the comment export: landed JSON pages -> comments with nested replies.

Landed inputs:

* video lookups ``bvid, fetched_at, body`` -- ``{code, message, data: {aid}}``
* comment pages ``oid, page, fetched_at, body`` -- ``{data: {replies: [item, ...]}}``
* reply pages ``oid, root, page, fetched_at, body`` -- the same envelope for the replies
  of the top-level comment ``rpid = root``.

Bodies are parsed right where they are read, and only the fields the export uses
travel through shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.text import epoch_text
from campusflow.operators.common import SCAN_BLOCK, blocked_running_sum, snapshot
from campusflow.operators.logs import approx_distinct

DEFAULT_TZ = "Asia/Shanghai"
DEFAULT_CAP = 10_000
REPLY_PAGE_SIZE = 20
UNKNOWN_ERROR = "未知错误"

VIDEO_SCHEMA = "struct<code:bigint,message:string,data:struct<aid:bigint>>"
ITEM_SCHEMA = (
    "struct<rpid:bigint,count:bigint,like:bigint,ctime:bigint,"
    "member:struct<uname:string>,content:struct<message:string>>"
)
PAGE_SCHEMA = f"struct<data:struct<replies:array<{ITEM_SCHEMA}>>>"
REPLY_TYPE = "array<struct<user:string,content:string,like_count:bigint,time:string>>"


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (json_object_keys is null otherwise)."""
    return F.json_object_keys(body).isNotNull()


# -- videos -------------------------------------------------------------------


def resolve_videos(lookups: DataFrame) -> DataFrame:
    """``bvid, status, oid, message`` from each bvid's latest lookup.

    status: 'bad_json', 'api_error' (message from the body, else '未知错误'),
    'zero_id' (code 0 but no usable aid) or 'ok' with ``oid = data.aid``.
    """
    latest = lookups.groupBy("bvid").agg(F.max(F.struct("fetched_at", "body")).alias("l"))
    parsed = parse_once(latest.select("bvid", F.col("l.body").alias("body")), VIDEO_SCHEMA, ["bvid"])
    aid = F.col("j.data.aid")
    status = (
        F.when(~F.col("obj"), "bad_json")
        .when(F.col("j.code").isNull() | (F.col("j.code") != 0), "api_error")
        .when(aid.isNull() | (aid == 0), "zero_id")
        .otherwise("ok")
    )
    return parsed.select(
        "bvid",
        status.alias("status"),
        F.when(status == "ok", aid).alias("oid"),
        F.when(status == "api_error", F.coalesce(F.col("j.message"), F.lit(UNKNOWN_ERROR))).alias("message"),
    )


def resolved_oids(videos: DataFrame) -> DataFrame:
    """Distinct ``oid`` of videos resolved with status 'ok'."""
    return videos.where(F.col("status") == "ok").select("oid").distinct()


# -- top-level pages ----------------------------------------------------------


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (oid, page): the landing with the greatest fetched_at, body as landed."""
    return (
        pages.groupBy("oid", "page")
        .agg(F.max(F.struct("fetched_at", "body")).alias("l"))
        .select("oid", "page", "l.fetched_at", "l.body")
    )


def _root_item_ok(x: Column) -> Column:
    return (
        x["rpid"].isNotNull()
        & x["count"].isNotNull()
        & x["like"].isNotNull()
        & x["ctime"].isNotNull()
        & x["member"]["uname"].isNotNull()
        & x["content"]["message"].isNotNull()
    )


def parse_once(df: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``obj`` (body is a JSON object) and ``j`` (the parsed body).

    The parse is its own projection, so every later reference reads the parsed
    column instead of parsing the text again.
    """
    body = F.col("body")
    return df.select(*keep, is_json_object(body).alias("obj"), F.from_json(body, schema).alias("j"))


def page_status(obj: Column, j: Column) -> tuple[Column, Column]:
    """(status, items) of a parsed top-level page; items only when the status is 'ok'.

    First match wins: 'bad_json', 'no_data', 'no_replies', 'bad_item' (any item
    lacks a needed field, which spoils the whole page), 'empty', 'ok'.
    """
    replies = j["data"]["replies"]
    status = (
        F.when(~obj, "bad_json")
        .when(j["data"].isNull(), "no_data")
        .when(replies.isNull(), "no_replies")
        .when(F.exists(replies, lambda x: ~_root_item_ok(x)), "bad_item")
        .when(F.size(replies) == 0, "empty")
        .otherwise("ok")
    )
    return status, F.when(status == "ok", replies)


def parsed_pages(pages: DataFrame, keys: tuple[str, ...] = ("oid", "page")) -> DataFrame:
    """Latest landing per ``keys`` with ``status``, ``n_items`` and the parsed ``items``.

    The body is parsed before the shuffle, so only the used fields travel.
    """
    parsed = parse_once(pages, PAGE_SCHEMA, [*keys, "fetched_at"])
    status, items = page_status(F.col("obj"), F.col("j"))
    slim = parsed.select(*keys, "fetched_at", status.alias("status"), items.alias("items"))
    return (
        slim.groupBy(*keys)
        .agg(F.max_by(F.struct("status", "items"), F.col("fetched_at")).alias("l"))
        .select(
            *keys,
            "l.status",
            F.coalesce(F.size("l.items"), F.lit(0)).cast("int").alias("n_items"),
            "l.items",
        )
    )


def page_validity(parsed: DataFrame) -> DataFrame:
    """``oid, page, status, n_items`` of every latest page."""
    return parsed.select("oid", "page", "status", "n_items")


def crawl_run(parsed: DataFrame, oids: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Pages a crawl takes per video: ``oid, page, n, running_total``.

    Pages 1, 2, ... are taken while each exists with status 'ok' and the comments
    taken before it number fewer than ``cap``.  The first gap is found by a join of
    each usable page with its successor, so no video is ever gathered in one task;
    the running total is a blocked scan for the same reason.
    """
    ok = parsed.where(F.col("status") == "ok").select("oid", "page", "n_items").join(oids, "oid", "left_semi")
    keys = ok.select("oid", "page")
    candidates = keys.select("oid", (F.col("page") + 1).alias("page")).unionByName(
        oids.select("oid", F.lit(1).alias("page"))
    )
    gaps = candidates.join(keys, ["oid", "page"], "left_anti")
    first_gap = gaps.groupBy("oid").agg(F.min("page").alias("first_gap"))
    run = ok.join(first_gap, "oid").where(F.col("page") < F.col("first_gap")).drop("first_gap")
    totals = blocked_running_sum(
        run.select("oid", "page", F.col("n_items").alias("n")),
        ["oid"],
        F.floor(F.col("page") / SCAN_BLOCK),
        ["page"],
        "n",
        "running_total",
    )
    return totals.where(F.col("running_total") - F.col("n") < cap).select(
        "oid", "page", F.col("n").cast("int").alias("n"), "running_total"
    )


def root_comments(run: DataFrame, parsed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per item of each taken page, ``pos`` counting from 1.

    ``parsed`` is already partitioned by (oid, page), so only the small run table
    moves for this join.
    """
    taken = parsed.join(run.select("oid", "page"), ["oid", "page"], "left_semi")
    items = taken.select("oid", "page", F.posexplode("items").alias("pos0", "it"))
    it = F.col("it")
    return items.select(
        "oid",
        "page",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        it["rpid"].alias("rpid"),
        it["member"]["uname"].alias("user"),
        it["content"]["message"].alias("content"),
        it["like"].alias("like_count"),
        epoch_text(it["ctime"], tz).alias("time"),
        it["count"].alias("declared_count"),
    )


# -- reply pages --------------------------------------------------------------


def _reply_item_ok(x: Column) -> Column:
    return (
        x["like"].isNotNull()
        & x["ctime"].isNotNull()
        & x["member"]["uname"].isNotNull()
        & x["content"]["message"].isNotNull()
    )


def first_reply_pages(reply_pages: DataFrame, tz: str = DEFAULT_TZ, limit: int = REPLY_PAGE_SIZE) -> DataFrame:
    """``oid, root, usable, replies`` from the latest landing of each parent's reply page 1.

    A page is usable when it is a JSON object with non-null data and replies and every
    item has like, ctime, member.uname and content.message.  ``replies`` keeps the first
    ``limit`` items in page order as (user, content, like_count, time); null if unusable.
    """
    j = F.col("j")
    replies = j["data"]["replies"]
    usable = (
        F.col("obj")
        & j["data"].isNotNull()
        & replies.isNotNull()
        & F.coalesce(F.forall(replies, _reply_item_ok), F.lit(False))
    )
    kept = F.transform(
        F.slice(replies, 1, limit),
        lambda x: F.struct(
            x["member"]["uname"].alias("user"),
            x["content"]["message"].alias("content"),
            x["like"].alias("like_count"),
            epoch_text(x["ctime"], tz).alias("time"),
        ),
    )
    parsed = parse_once(reply_pages.where(F.col("page") == 1), PAGE_SCHEMA, ["oid", "root", "fetched_at"])
    flagged = parsed.select("oid", "root", "fetched_at", "j", usable.alias("usable"))
    slim = flagged.select("oid", "root", "fetched_at", "usable", F.when(F.col("usable"), kept).alias("replies"))
    return (
        slim.groupBy("oid", "root")
        .agg(F.max_by(F.struct("usable", "replies"), F.col("fetched_at")).alias("l"))
        .select("oid", "root", "l.usable", "l.replies")
    )


def attach_replies(roots: DataFrame, first_pages: DataFrame) -> DataFrame:
    """Root comments with ``sub_comments``, ``reply_count`` and ``reply_page`` added.

    ``sub_comments`` is [] when declared_count is 0 or there is no usable reply page 1;
    ``reply_page`` is 'none', 'bad' or 'ok' for the latest landing of that page.  One
    join on (oid, rpid), a unique key, so a hot video does not gather in one task.
    """
    pages = first_pages.withColumnRenamed("root", "rpid")
    empty = F.array().cast(REPLY_TYPE)
    joined = roots.join(pages, ["oid", "rpid"], "left")
    subs = F.when(F.col("declared_count") == 0, empty).otherwise(F.coalesce("replies", empty))
    return joined.select(
        "oid",
        "page",
        "pos",
        "rpid",
        "user",
        "content",
        "like_count",
        "time",
        "declared_count",
        F.size(subs).cast("int").alias("reply_count"),
        subs.alias("sub_comments"),
        F.when(F.col("usable").isNull(), "none").when(F.col("usable"), "ok").otherwise("bad").alias("reply_page"),
    )


THREAD_COLUMNS = [
    "oid",
    "page",
    "pos",
    "rpid",
    "user",
    "content",
    "like_count",
    "time",
    "declared_count",
    "reply_count",
    "sub_comments",
]


def comment_totals(
    oids: DataFrame, run: DataFrame, parsed: DataFrame, thread_rows: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per resolved video: pages taken, comments, replies kept and why the crawl stopped."""
    taken = run.groupBy("oid").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").cast("long").alias("comments"),
        F.max("page").alias("last_page"),
    )
    replies = thread_rows.groupBy("oid").agg(F.sum("reply_count").cast("long").alias("replies"))
    base = (
        oids.join(taken, "oid", "left")
        .join(replies, "oid", "left")
        .select(
            "oid",
            F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
            (F.coalesce("last_page", F.lit(0)) + 1).cast("int").alias("next_page"),
        )
    )
    nxt = parsed.select("oid", F.col("page").alias("next_page"), F.col("status").alias("next_status"))
    stop = (
        F.when(F.col("comments") >= cap, "cap")
        .when(F.col("next_status").isNull(), "missing")
        .otherwise(F.col("next_status"))
    )
    return base.join(nxt, ["oid", "next_page"], "left").select(
        "oid", "pages", "comments", "replies", stop.alias("stop")
    )


def reply_users(thread_rows: DataFrame) -> DataFrame:
    """``oid, user`` of every kept reply."""
    return thread_rows.select("oid", F.explode("sub_comments").alias("r")).select("oid", F.col("r.user").alias("user"))


def commenter_counts(thread_rows: DataFrame) -> DataFrame:
    """Per (oid, user): top-level comments and kept replies written."""
    roots = thread_rows.select("oid", "user", F.lit(1).alias("c"), F.lit(0).alias("r"))
    reps = reply_users(thread_rows).select("oid", "user", F.lit(0).alias("c"), F.lit(1).alias("r"))
    return (
        roots.unionByName(reps)
        .groupBy("oid", "user")
        .agg(F.sum("c").cast("long").alias("n_comments"), F.sum("r").cast("long").alias("n_replies"))
    )


def approx_commenters(oids: DataFrame, thread_rows: DataFrame) -> DataFrame:
    """Per resolved video: exact items (comments + kept replies) and approximate distinct users."""
    users = thread_rows.select("oid", "user").unionByName(reply_users(thread_rows))
    per = users.groupBy("oid").agg(F.count(F.lit(1)).alias("n_items"), approx_distinct(F.col("user")).alias("approx_users"))
    return oids.join(per, "oid", "left").select(
        "oid",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("approx_users", F.lit(0)).cast("double").alias("approx_users"),
    )


def like_quantiles(roots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per video with comments: n and approximate median and 90th percentile of likes."""
    q = F.percentile_approx("like_count", [0.5, 0.9], accuracy)
    return (
        roots.groupBy("oid")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("oid", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))
    )


def reply_truncation(thread_rows: DataFrame) -> DataFrame:
    """Comments whose kept replies fall short of the declared count, with the reason."""
    reason = (
        F.when(F.col("reply_page") == "none", "no_reply_page")
        .when(F.col("reply_page") == "bad", "bad_reply_page")
        .when((F.col("declared_count") > REPLY_PAGE_SIZE) & (F.col("reply_count") == REPLY_PAGE_SIZE), "cut_at_20")
        .otherwise("short_page")
    )
    return thread_rows.where(F.col("declared_count") > F.col("reply_count")).select(
        "oid", "page", "pos", "rpid", "declared_count", "reply_count", reason.alias("reason")
    )


def comments_per_day(thread_rows: DataFrame) -> DataFrame:
    """Per (oid, local date): top-level comments and kept replies."""
    roots = thread_rows.select("oid", F.substring("time", 1, 10).alias("d"), F.lit(1).alias("c"), F.lit(0).alias("r"))
    reps = thread_rows.select("oid", F.explode("sub_comments").alias("x")).select(
        "oid", F.substring("x.time", 1, 10).alias("d"), F.lit(0).alias("c"), F.lit(1).alias("r")
    )
    return (
        roots.unionByName(reps)
        .groupBy("oid", F.to_date("d").alias("local_date"))
        .agg(F.sum("c").cast("long").alias("n_comments"), F.sum("r").cast("long").alias("n_replies"))
    )


def repeated_comments(roots: DataFrame) -> DataFrame:
    """(oid, rpid) taken more than once, with the pages they were on."""
    return (
        roots.groupBy("oid", "rpid")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("page")).alias("pages"))
        .where(F.col("n") > 1)
    )


def thread_texts(threads: DataFrame) -> DataFrame:
    """``oid, text``: the content of every comment and of every reply kept with it."""
    replies = F.transform("sub_comments", lambda reply: reply["content"])
    return threads.select("oid", F.explode(F.concat(F.array("content"), replies)).alias("text")).where("text IS NOT NULL")


def terms_of(text: Column) -> Column:
    """Distinct terms of a text: runs of ASCII letters and digits in lower case, and pairs of Chinese characters.

    Chinese is written without spaces, so every two neighbours count as a term; all other
    characters only separate.
    """
    words = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0))
    # The look-ahead finds a pair at every character, so pairs overlap.
    pairs = F.regexp_extract_all(text, F.lit(r"(?=([\u4E00-\u9FFF]{2}))"), F.lit(1))
    return F.array_distinct(F.concat(F.transform(words, F.lower), pairs))


def comment_terms(texts: DataFrame) -> DataFrame:
    """``oid, term, n_texts, n_videos, score`` for every term of the ``oid, text`` rows.

    The score rises with the video's texts that hold the term and falls with the number of
    videos that have it: n_texts * ln(1 + videos / n_videos).
    """
    per_video = texts.select("oid", F.explode(terms_of(F.col("text"))).alias("term"))
    counted = snapshot(per_video.groupBy("oid", "term").agg(F.count(F.lit(1)).alias("n_texts")), "terms")
    spread = snapshot(counted.groupBy("term").agg(F.count(F.lit(1)).alias("n_videos")), "term-videos")
    videos = texts.select("oid").distinct().count()
    score = F.col("n_texts") * F.log(1 + F.lit(videos) / F.col("n_videos"))
    return counted.join(spread, "term").select("oid", "term", "n_texts", "n_videos", score.alias("score"))


# -- repeated crawls -----------------------------------------------------------


def complete_crawls(parsed: DataFrame) -> DataFrame:
    """``oid, crawl_at, end_page`` of the crawls that reached the end of the comments.

    ``parsed`` has the latest landing per (oid, crawl_at, page).  The first page without
    comments ends a crawl, and all pages before it must be usable.
    """
    crawl = ["oid", "crawl_at"]
    ended = F.col("status").isin("empty", "no_replies")
    ends = parsed.where(ended & (F.col("page") >= 1)).groupBy(*crawl).agg(F.min("page").alias("end_page"))
    usable = parsed.where((F.col("status") == "ok") & (F.col("page") >= 1)).select(*crawl, "page")
    before = usable.join(ends, crawl).where("page < end_page").groupBy(*crawl).agg(F.count("*").alias("n"))
    return ends.join(before, crawl, "left").where(F.coalesce("n", F.lit(0)) == F.col("end_page") - 1).drop("n")


def comment_history(parsed: DataFrame, crawls: DataFrame) -> DataFrame:
    """Which text of each comment stood from when to when, over a video's complete ``crawls``.

    One row per run of successive crawls with the same text.  ``valid_to`` is the crawl
    after the run, in which the comment was 'edited' or 'gone'; both are null for texts
    that still stood in the last crawl.  A comment on two pages of one crawl, because new
    ones shifted the rest, counts at its last place.
    """
    by_time = Window.partitionBy("oid").orderBy("crawl_at")
    numbered = crawls.select(
        "*", F.row_number().over(by_time).alias("crawl_no"), F.lead("crawl_at").over(by_time).alias("next_at")
    )
    usable = parsed.where("status = 'ok' and page >= 1").join(numbered, ["oid", "crawl_at"]).where("page < end_page")
    items = usable.select("oid", "crawl_no", "crawl_at", "next_at", "page", F.posexplode("items").alias("pos", "item"))
    text = F.struct(F.col("item.content.message").alias("content"), F.col("item.like").alias("like_count"))
    seen = (
        items.groupBy("oid", F.col("item.rpid").alias("rpid"), "crawl_no", "crawl_at", "next_at")
        .agg(F.max_by(text, F.struct("page", "pos")).alias("last"))
        .select("*", "last.*")
    )
    of_comment = Window.partitionBy("oid", "rpid").orderBy("crawl_no")
    follows = (F.lag("crawl_no").over(of_comment) == F.col("crawl_no") - 1) & (F.lag("content").over(of_comment) == F.col("content"))
    marked = seen.select(
        "*",
        F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1).alias("starts"),
        (F.lead("crawl_no").over(of_comment) == F.col("crawl_no") + 1).alias("stays"),
    ).withColumn("run", F.sum("starts").over(of_comment))
    end = F.max_by(F.struct("next_at", "like_count", "stays"), "crawl_no").alias("end")
    runs = marked.groupBy("oid", "rpid", "run", "content").agg(F.min("crawl_at").alias("valid_from"), F.count("*").alias("n_crawls"), end)
    ended_by = F.when(F.col("end.next_at").isNotNull(), F.when(F.col("end.stays"), "edited").otherwise("gone"))
    return runs.select(
        "oid", "rpid", "valid_from", F.col("end.next_at").alias("valid_to"), "content", "n_crawls", "end.like_count", ended_by.alias("ended_by")
    )
