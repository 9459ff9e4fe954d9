"""Replay-safe landing store and partition replacement for incremental recomputation.

Each micro-batch writes its rows under ``store/batch_id=N`` (overwriting that folder,
so a replayed batch after a restart leaves no duplicates), then recomputes only the
keys it touched and replaces their output partitions with dynamic partition
overwrite.  The stored landings are the complete input, so any arrival order or
replay gives the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_batch(batch: DataFrame, store_dir: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch of landed rows under its batch id, partitioned by ``by``.

    Partitioning by the recomputation key lets later batches read back only the
    partitions they touched.
    """
    writer = batch.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(f"{store_dir.rstrip('/')}/batch_id={batch_id}")


def read_store(spark: SparkSession, store_dir: str, by: str | None = None, keys: list | None = None) -> DataFrame:
    """Stored landings so far, only the ``by`` partitions in ``keys`` when given."""
    df = spark.read.parquet(store_dir)
    if by and keys is not None:
        df = df.where(F.col(by).isin(keys))
    return df.drop("batch_id")


def whole_batches(spark: SparkSession, folder: str, after: int = -1) -> list[int]:
    """Ids greater than ``after`` of the batches that were written to an end under ``folder``, in order."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(root)]
    ids = sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))
    ended = lambda i: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id={i}/_SUCCESS"))
    return [i for i in ids if i > after and ended(i)]


def partition_column(spark: SparkSession, path: str) -> str | None:
    """The first column by which the table at ``path`` is partitioned; None if there is no such table."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(root)] if files.exists(root) else []
    return next((name.split("=")[0] for name in names if "=" in name and not name.startswith((".", "_"))), None)


def touched_keys(batch: DataFrame, key: str) -> list:
    """Distinct values of a recomputation key in one micro-batch (days or buckets: a short list)."""
    return [row[0] for row in batch.select(key).distinct().collect()]


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Overwrite the partitions of ``path`` that ``df`` holds, leaving the others."""
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An output table written by partition replacement; empty when nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
