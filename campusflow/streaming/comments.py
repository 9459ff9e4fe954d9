"""Comment threads kept current as comment and reply pages land, in any order, with replays.

Comment pages and reply pages stream in as one envelope stream.  Each micro-batch
stores its pages under a video bucket, then rebuilds the threads of every video in the
buckets it touched from all stored pages and replaces those ``bucket=`` partitions.
Video lookups are read whole.  Because the store holds every landing and the
rebuild keeps the newest fetch per page, a page landing early, late or twice
changes nothing in the final table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators.comments import THREAD_COLUMNS
from campusflow.plans.comments import comment_tables
from campusflow.session import temporary_tables
from campusflow.streaming.store import read_output, read_store, replace_partitions, store_batch, touched_keys

PAGES_SCHEMA = "oid bigint, page int, fetched_at timestamp, body string"
REPLIES_SCHEMA = "oid bigint, root bigint, page int, fetched_at timestamp, body string"
BUCKETS = 64


def video_bucket(oid: Column, buckets: int = BUCKETS) -> Column:
    """Output partition of a video."""
    return F.pmod(F.xxhash64(oid), F.lit(buckets)).cast("int")


def _envelope(pages: DataFrame, replies: DataFrame, buckets: int) -> DataFrame:
    p = pages.select(
        F.lit("page").alias("kind"), "oid", F.lit(None).cast("bigint").alias("root"), "page", "fetched_at", "body"
    )
    r = replies.select(F.lit("reply").alias("kind"), "oid", "root", "page", "fetched_at", "body")
    return p.unionByName(r).withColumn("bucket", video_bucket(F.col("oid"), buckets))


def recompute_buckets(
    spark: SparkSession, store_dir: str, buckets: list, lookups: DataFrame, out_dir: str, n_buckets: int, **kw
) -> None:
    """Rebuild the threads of the videos in ``buckets`` and replace those partitions."""
    with temporary_tables(spark):
        stored = read_store(spark, store_dir, "bucket", buckets)
        pages = stored.where(F.col("kind") == "page").select("oid", "page", "fetched_at", "body")
        replies = stored.where(F.col("kind") == "reply").select("oid", "root", "page", "fetched_at", "body")
        threads = comment_tables(lookups, pages, replies, **kw)["comment_threads"]
        threads = threads.withColumn("bucket", video_bucket(F.col("oid"), n_buckets))
        # One marker row (null oid) per touched bucket, so a bucket whose videos lost all
        # their threads is still replaced rather than left with its old rows.
        markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        for name, dtype in threads.dtypes:
            if name != "bucket":
                markers = markers.withColumn(name, F.lit(None).cast(dtype))
        replace_partitions(threads.unionByName(markers), out_dir, ["bucket"])


def start_comment_threads(
    spark: SparkSession,
    pages_dir: str,
    replies_dir: str,
    lookups: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    buckets: int = BUCKETS,
    available_now: bool = True,
    **kw,
) -> StreamingQuery:
    """Start the stream over both landing folders; ``kw`` passes tz and cap through."""
    pages = spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(pages_dir)
    replies = spark.readStream.schema(REPLIES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(replies_dir)
    store_dir = f"{out_dir.rstrip('/')}/_store"
    threads_dir = f"{out_dir.rstrip('/')}/comment_threads"

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, store_dir, batch_id, "bucket")
        touched = touched_keys(batch, "bucket")
        if touched:
            recompute_buckets(spark, store_dir, touched, lookups, threads_dir, buckets, **kw)

    writer = (
        _envelope(pages, replies, buckets).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


THREADS_SCHEMA = (
    "oid bigint, page int, pos int, rpid bigint, user string, content string, like_count bigint, time string, "
    "declared_count bigint, reply_count int, "
    "sub_comments array<struct<user:string,content:string,like_count:bigint,time:string>>, bucket int"
)


def current_threads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current comment threads table."""
    table = read_output(spark, f"{out_dir.rstrip('/')}/comment_threads", THREADS_SCHEMA)
    return table.where(F.col("oid").isNotNull()).select(*THREAD_COLUMNS)


def run_comment_threads(
    spark: SparkSession, pages_dir: str, replies_dir: str, lookups: DataFrame, out_dir: str, checkpoint_dir: str, **kw
) -> DataFrame:
    """Process everything landed so far, then return the current threads."""
    query = start_comment_threads(spark, pages_dir, replies_dir, lookups, out_dir, checkpoint_dir, **kw)
    query.awaitTermination()
    return current_threads(spark, out_dir)
