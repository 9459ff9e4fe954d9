"""Shared DataFrame building blocks: stored intermediate tables and skew-safe ordered scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import fresh_dir

# Rows per block in blocked scans: a group is cut into blocks of ordered rows, so no
# task ever holds more than one block of a hot group.
SCAN_BLOCK = 4096


def snapshot(df: DataFrame, name: str = "snapshot") -> DataFrame:
    """``df`` computed once, written as Parquet to the session's shared folder and read back.

    Later uses read only the columns they need, the work is not repeated, and a lost
    executor does not send the job back to the sources.  Unlike a cached plan, a later
    read of the same folder after new files land is not served the old rows.  Spark knows
    the size of the written files, so it broadcasts a small table in a join and shuffles a
    large one by its own byte limit.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``spark.sql.shuffle.partitions`` parts that are not merged again.

    Spark merges small shuffle partitions by their compressed size.  Rows that compress well,
    as those with long paths do, then take many times that size in one task's memory when
    they are sorted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def blocked_running_sum(
    df: DataFrame, keys: list[str], block: Column, order: list[str], value: str, out: str
) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, rows unbounded preceding to current.

    ``block`` must be non-decreasing in ``order`` within a group (for example page div
    4096).  Each block is summed on its own, block totals are summed per group, and
    the two are added, so a group with a huge number of rows is spread over many tasks
    instead of one window partition.
    """
    df = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_within", F.sum(value).over(inner))
    totals = df.groupBy(*keys, "_blk").agg(F.sum(value).alias("_blk_sum"))
    before = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_blk_sum").over(
                Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_blk_sum")
    return (
        within.join(before, [*keys, "_blk"], "left")
        .withColumn(out, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_blk", "_within", "_before")
    )


def blocked_fill_forward(
    df: DataFrame, keys: list[str], block: Column, order: list[str], value: str, out: str
) -> DataFrame:
    """Last non-null ``value`` per ``keys`` in ``order`` up to and including each row.

    Same blocking as :func:`blocked_running_sum`: the last non-null value inside the
    block is taken by a window over one block; earlier blocks contribute their last
    non-null value through a small per-block table.
    """
    df = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_within", F.last(value, ignorenulls=True).over(inner))
    # One row per block: its last non-null value (null if none), then the last non-null
    # value of the earlier blocks by a window over blocks, which are few per group.
    order_struct = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    prior = (
        df.groupBy(*keys, "_blk")
        .agg(F.max_by(F.col(value), order_struct).alias("_blk_last"))
        .withColumn(
            "_before",
            F.last("_blk_last", ignorenulls=True).over(
                Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_blk_last")
    )
    return (
        within.join(prior, [*keys, "_blk"], "left")
        .withColumn(out, F.coalesce(F.col("_within"), F.col("_before")))
        .drop("_blk", "_within", "_before")
    )
