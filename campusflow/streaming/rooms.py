"""Daily room checks kept current as source reads and booking rows land.

Two landing folders stream in -- source reads and booking rows -- as one envelope
stream.  Each micro-batch stores its rows, finds the days it touched and recomputes
the comparison, plans and alerts of those days from the store, replacing their
``day=`` partitions.  The registry is a fixed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.plans.rooms import operations_from
from campusflow.streaming.store import read_output, read_store, replace_partitions, store_batch, touched_keys

READS_SCHEMA = "site string, day date, source string, read_ok boolean, detail string, read_at timestamp"
BOOKINGS_SCHEMA = "site string, day date, source string, sheet string, row_no bigint, cells array<string>"
ENVELOPE = ["kind", "site", "day", "source", "read_ok", "detail", "row_no", "cells"]
OUTPUTS = ["room_reconciliation", "power_on_plan", "power_off_plan", "mismatch_alerts", "room_operations"]


def _envelope(reads: DataFrame, bookings: DataFrame) -> DataFrame:
    r = reads.select(
        F.lit("read").alias("kind"),
        "site",
        "day",
        "source",
        "read_ok",
        "detail",
        F.lit(None).cast("bigint").alias("row_no"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    b = bookings.select(
        F.lit("booking").alias("kind"),
        "site",
        "day",
        "source",
        F.lit(None).cast("boolean").alias("read_ok"),
        F.lit(None).cast("string").alias("detail"),
        "row_no",
        "cells",
    )
    return r.unionByName(b)


def recompute_days(spark: SparkSession, store_dir: str, days: list, registry: DataFrame, out_dir: str) -> None:
    """Recompute every output for the given days from the store and replace their partitions."""
    stored = read_store(spark, store_dir, "day", days)
    reads = stored.where(F.col("kind") == "read").select("site", "day", "source", "read_ok", "detail").distinct()
    bookings = stored.where(F.col("kind") == "booking").select("site", "day", "source", "row_no", "cells").dropDuplicates(
        ["site", "day", "source", "row_no"]
    )
    tables = operations_from(bookings, reads, registry)
    for name in OUTPUTS:
        # One row without a site per day, so that a day whose rows are gone is replaced too.
        table = tables[name]
        markers = spark.createDataFrame([(d,) for d in days], "day date")
        for column, kind in table.dtypes:
            if column != "day":
                markers = markers.withColumn(column, F.lit(None).cast(kind))
        replace_partitions(table.unionByName(markers), f"{out_dir.rstrip('/')}/{name}", ["day"])


def start_room_checks(
    spark: SparkSession,
    reads_dir: str,
    bookings_dir: str,
    registry: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over both landing folders."""
    reads = spark.readStream.schema(READS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(reads_dir)
    bookings = spark.readStream.schema(BOOKINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(bookings_dir)
    store_dir = f"{out_dir.rstrip('/')}/_store"
    registry = registry.select("site", "room", "address")

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, store_dir, batch_id, "day")
        touched = touched_keys(batch, "day")
        if touched:
            recompute_days(spark, store_dir, touched, registry, out_dir)

    writer = _envelope(reads, bookings).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


RECONCILIATION_SCHEMA = (
    "site string, status string, timetable_auto array<bigint>, duty_auto array<bigint>, "
    "only_timetable array<bigint>, only_duty array<bigint>, day date"
)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current reconciliation table (the other outputs are read the same way, without their null sites)."""
    df = read_output(spark, f"{out_dir.rstrip('/')}/room_reconciliation", RECONCILIATION_SCHEMA).where("site is not null")
    return df.select("site", "day", "status", "timetable_auto", "duty_auto", "only_timetable", "only_duty")


def run_room_checks(spark: SparkSession, reads_dir: str, bookings_dir: str, registry: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process everything landed so far, then return the current reconciliation."""
    query = start_room_checks(spark, reads_dir, bookings_dir, registry, out_dir, checkpoint_dir, **kw)
    query.awaitTermination()
    return current_table(spark, out_dir)
