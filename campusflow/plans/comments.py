"""Comment export jobs over a data folder holding ``video_lookups``, ``comment_pages`` and
``reply_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import comments as C
from campusflow.operators.common import snapshot
from campusflow.session import fresh_dir, temporary_tables
from campusflow.sinks.files import read_comments_csv, write_comments_csv, write_partitioned
from campusflow.sources.tables import read_table
from campusflow.streaming.store import read_output, touched_keys

DEFAULT_TZ = C.DEFAULT_TZ
DEFAULT_CAP = C.DEFAULT_CAP


def comment_tables(
    lookups: DataFrame, pages: DataFrame, reply_pages: DataFrame, tz: str = DEFAULT_TZ, cap: int = DEFAULT_CAP
) -> dict[str, DataFrame]:
    """Every table of the comment export, from the three landed inputs."""
    videos = C.resolve_videos(lookups)
    oids = snapshot(C.resolved_oids(videos), "videos")
    # Parsed pages feed the crawl run, the comments and the stop reasons: parse once.
    parsed = snapshot(C.parsed_pages(pages), "pages")
    run = C.crawl_run(parsed, oids, cap)
    roots = C.root_comments(run, parsed, tz)
    full = C.attach_replies(roots, C.first_reply_pages(reply_pages, tz))
    return {
        "video_resolution": videos,
        "page_validity": C.page_validity(parsed),
        "crawl_page_run": run,
        "root_comments": roots,
        "reply_threads": full.select("oid", "page", "pos", "rpid", full["sub_comments"].alias("replies")),
        "comment_threads": full.select(*C.THREAD_COLUMNS),
        "thread_rows": full,
        "comment_totals": C.comment_totals(oids, run, parsed, full, cap),
        "oids": oids,
    }


def _tables(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, cap: int = DEFAULT_CAP) -> dict[str, DataFrame]:
    return comment_tables(
        read_table(spark, data_dir, "video_lookups").select("bvid", "fetched_at", "body"),
        read_table(spark, data_dir, "comment_pages").select("oid", "page", "fetched_at", "body"),
        read_table(spark, data_dir, "reply_pages").select("oid", "root", "page", "fetched_at", "body"),
        tz,
        cap,
    )


def video_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each public video id resolved to its numeric id, or why not."""
    return C.resolve_videos(read_table(spark, data_dir, "video_lookups"))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed comment pages keyed by (oid, page), the newest fetch winning."""
    return C.latest_pages(read_table(spark, data_dir, "comment_pages").select("oid", "page", "fetched_at", "body"))


STORED_PAGE = "oid bigint, page int, fetched_at timestamp, body string, bucket int"


def merge_latest_pages(spark: SparkSession, landed: DataFrame, store_dir: str, buckets: int = 256) -> None:
    """Merge landed comment pages into the table at ``store_dir``, keyed by (oid, page).

    A newer fetch replaces an older one, so merging the same landings again changes
    nothing.  The table is partitioned by a hash of the key, and only the partitions that
    the landings touch are read and replaced.  Keep ``buckets`` the same for one table.
    """
    bucket = F.pmod(F.xxhash64("oid", "page"), F.lit(buckets)).cast("int")
    fresh = landed.select("oid", "page", "fetched_at", "body", bucket.alias("bucket"))
    with temporary_tables(spark):
        touched = touched_keys(fresh, "bucket")
        stored = read_output(spark, store_dir, STORED_PAGE).where(F.col("bucket").isin(touched))
        merged = C.latest_pages(stored.unionByName(fresh)).withColumn("bucket", bucket)
        write_partitioned(snapshot(merged, "merged-pages"), store_dir, ["bucket"])


def page_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed top-level comment page."""
    pages = read_table(spark, data_dir, "comment_pages").select("oid", "page", "fetched_at", "body")
    return C.page_validity(C.parsed_pages(pages))


def crawl_page_run(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Pages a crawl takes per video."""
    return _tables(spark, data_dir, cap=cap)["crawl_page_run"]


def root_comments(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, cap: int = DEFAULT_CAP) -> DataFrame:
    """Top-level comments of the pages a crawl takes."""
    return _tables(spark, data_dir, tz, cap)["root_comments"]


def reply_threads(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """First-page replies of each top-level comment, nested in reply order."""
    return _tables(spark, data_dir, tz)["reply_threads"]


def comment_threads(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, cap: int = DEFAULT_CAP) -> DataFrame:
    """Top-level comments with their first replies nested, as exported."""
    return _tables(spark, data_dir, tz, cap)["comment_threads"]


def comment_totals(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per resolved video: pages, comments, replies and why the crawl stopped."""
    return _tables(spark, data_dir, cap=cap)["comment_totals"]


def commenter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and user: top-level comments and kept replies written."""
    return C.commenter_counts(_tables(spark, data_dir)["thread_rows"])


def approx_commenter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: exact items and approximate distinct commenters."""
    t = _tables(spark, data_dir)
    return C.approx_commenters(t["oids"], t["thread_rows"])


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: approximate median and 90th percentile of likes."""
    return C.like_quantiles(_tables(spark, data_dir)["root_comments"])


def reply_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose kept replies fall short of the declared count."""
    return C.reply_truncation(_tables(spark, data_dir)["thread_rows"])


def comments_per_day(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per video and local date: top-level comments and kept replies."""
    return C.comments_per_day(_tables(spark, data_dir, tz)["thread_rows"])


def repeated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments a crawl took on more than one page."""
    return C.repeated_comments(_tables(spark, data_dir)["root_comments"])


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What viewers of each video write about: terms of its comments, scored against all other videos."""
    return C.comment_terms(snapshot(C.thread_texts(_tables(spark, data_dir)["comment_threads"]), "texts"))


def comment_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment threads of each video written as CSV files, and the records read back from them."""
    folder = fresh_dir(spark, "comments-csv")
    write_comments_csv(_tables(spark, data_dir)["comment_threads"], folder)
    return read_comments_csv(spark, folder)


def comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text of each comment stood when, over repeated crawls, and whether it was edited or vanished.

    Pages without a video, crawl time or number belong to no crawl and are left out.
    """
    keys = ("oid", "crawl_at", "page")
    crawled = read_table(spark, data_dir, "comment_crawls").dropna(subset=keys)
    parsed = snapshot(C.parsed_pages(crawled, keys), "crawled-pages")
    return C.comment_history(parsed, C.complete_crawls(parsed))


def run_comment_export(
    spark: SparkSession, data_dir: str, out_dir: str, tz: str = DEFAULT_TZ, cap: int = DEFAULT_CAP
) -> dict[str, str]:
    """Write the thread CSV export, page statuses and totals under ``out_dir``."""
    out = out_dir.rstrip("/")
    paths = {
        "comment_csv_export": f"{out}/comments_csv",
        "page_validity": f"{out}/page_validity",
        "comment_totals": f"{out}/comment_totals",
    }
    with temporary_tables(spark):
        t = _tables(spark, data_dir, tz, cap)
        write_comments_csv(t["comment_threads"], paths["comment_csv_export"])
        t["page_validity"].write.mode("overwrite").parquet(paths["page_validity"])
        t["comment_totals"].write.mode("overwrite").parquet(paths["comment_totals"])
    return paths
