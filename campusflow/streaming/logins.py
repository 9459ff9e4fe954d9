"""Ten-day login counts kept current while log rows land (Structured Streaming).

Rows stream in from a landing folder of Parquet files shaped like ``log_rows``.  The
event time is the file's day (00:00 UTC); sliding windows of ten days start every
day, so the window ending at E covers days E-10 to E-1.  Copies of a row (same path
and row_no) count once.  The stream keeps one count per day and user, as each day lies in
ten windows; windows are summed when the counts are read.  Each micro-batch's updated
counts are written under their batch id, so a replayed batch overwrites itself and a restart resumes from the
checkpoint without loss or double counts; the current table keeps, per key, the
count from the latest batch.  Every few batches the current table is written whole, and
from then on only it and later batches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.text import unix_day_ts, utc_date
from campusflow.operators.common import in_parts
from campusflow.operators.logs import USER_HEADER, cell_by_name
from campusflow.streaming.store import whole_batches

LOG_SCHEMA = (
    "site string, day date, path string, sheet string, row_no bigint, landed_at timestamp, "
    "header array<string>, cells array<string>"
)
WINDOW_DAYS = 10
# A row counts in windows that end up to ten days after its day, and a window takes rows
# for eight days past its end; the watermark sits on the row's own day.
LATENESS = "19 days"
COUNTS_SCHEMA = "site string, day date, user string, n bigint"
# Batches after which the current table is written whole.
COMPACT_EVERY = 20


def daily_counts(rows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming counts per (site, day, user); rows later than ``lateness`` drop out."""
    events = (
        rows.select(
            "site",
            "path",
            "row_no",
            unix_day_ts(F.col("day")).alias("event_ts"),
            cell_by_name(USER_HEADER).alias("user"),
        )
        .withWatermark("event_ts", lateness)
        .dropDuplicates(["path", "row_no", "event_ts"])
        .where(F.col("user").isNotNull())
    )
    counts = events.groupBy("event_ts", "site", "user").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("site", utc_date(F.col("event_ts")).alias("day"), "user", "n")


def window_sums(per_day: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``site, window_end, user, n``: each day's count goes to the windows ending day+1..day+days."""
    ends = per_day.select(
        "site", "user", "n", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("window_end")
    )
    return ends.groupBy("site", "window_end", "user").agg(F.sum("n").cast("long").alias("n"))


def batch_window_counts(rows: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The same counts computed in one batch."""
    users = rows.select("site", "path", "row_no", "day", cell_by_name(USER_HEADER).alias("user"))
    once = users.dropDuplicates(["path", "row_no"]).where(F.col("user").isNotNull())
    return window_sums(once.groupBy("site", "day", "user").agg(F.count(F.lit(1)).alias("n")), days)


def start_login_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    files_per_batch: int = 1,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream from ``landing_dir``; updates go to ``out_dir/updates/batch_id=N``.

    After every ``compact_every`` batches the current daily counts go to ``out_dir/whole/batch_id=N``.
    """
    rows = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    updates = f"{out_dir.rstrip('/')}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            # A replayed batch must not read the table that it is about to replace.
            whole = current_days(spark, out_dir, before=batch_id)
            whole.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/whole/batch_id={batch_id}")

    writer = (
        daily_counts(rows, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The current table: ``site, window_end, user, n`` from :func:`current_days`."""
    return window_sums(current_days(spark, out_dir, before))


def current_days(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Per (site, day, user), the count of the latest batch.

    Reads the newest table that was written whole (by a batch ``before`` the given one, if
    any) and the updates since then.
    """
    out = out_dir.rstrip("/")
    whole = [i for i in whole_batches(spark, f"{out}/whole") if before is None or i < before][-1:]
    later = whole_batches(spark, f"{out}/updates", after=whole[0] if whole else -1)
    found = spark.createDataFrame([], f"{COUNTS_SCHEMA}, batch_id int")
    for folder, ids in ((f"{out}/whole", whole), (f"{out}/updates", later)):
        if ids:
            paths = [f"{folder}/batch_id={i}" for i in ids]
            found = found.unionByName(spark.read.schema(f"{COUNTS_SCHEMA}, batch_id int").option("basePath", folder).parquet(*paths))
    # Dealt by user, so that summing the windows needs no further shuffle of ten times the rows.
    return (
        in_parts(found, "site", "user")
        .groupBy("site", "day", "user")
        .agg(F.max_by("n", "batch_id").alias("n"))
        .select("site", "day", "user", F.col("n").cast("long").alias("n"))
    )


def run_login_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process everything landed so far, then return the current counts."""
    query = start_login_counts(spark, landing_dir, out_dir, checkpoint_dir, **kw)
    query.awaitTermination()
    return current_counts(spark, out_dir)
