"""The merged log kept current while log rows land (Structured Streaming).

Each micro-batch is added to the stored table, by day and ranges of sites.  Rows are told apart
by file and row number when the table is read, so a batch replayed after a stop, or a file
landed twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.session import temporary_tables
from campusflow.sinks.merged_log import add_to_merged_log, read_merged_log
from campusflow.streaming.logins import LOG_SCHEMA


def run_merged_log(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Merge everything landed so far into the table at ``table_dir`` and return it in its present layout."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            add_to_merged_log(batch, table_dir)

    landed = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_merged_log(spark, table_dir)
