"""Spread rows over shards by jump consistent hashing, with DataFrame functions alone.

A key's shard depends on the key and the number of shards only.  No ring table is kept,
and adding a shard moves rows into the new shard and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.texts import free_name, stored
from campusflow.sources.tables import read_table


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``.

    A key sits in bucket b until the number of buckets grows past its next jump,
    floor((b + 1) / r), where r in (0, 1] is drawn from the hash of the key and b.  The
    last bucket reached before ``shards`` is the shard.  A null key counts as one key.
    """

    def jump(bucket: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, bucket), 33) + 1) / F.lit(float(1 << 31))
        return F.floor((bucket + 1) / draw)

    def step(state: Column, _: Column) -> Column:
        ahead = F.struct(state["next"].alias("bucket"), jump(state["next"]).alias("next"))
        return F.when(state["next"] < shards, ahead).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("bucket"), jump(zero).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["bucket"].cast("int"))


def number_in_shards(df: DataFrame, shard: str, order: list[str], into: str = "slot") -> DataFrame:
    """``df`` with a gapless number from 0 within each shard.

    Rows are numbered inside each (shard, input partition) and shifted by the counts of
    the partitions before, so no task holds a whole shard.  The rows are stored first,
    which fixes each row's partition even if an executor is lost.
    """
    part, offset = free_name(df, "_part"), free_name(df, "_offset")
    placed = stored(df.withColumn(part, F.spark_partition_id()), "shards")
    counts = placed.groupBy(shard, part).agg(F.count("*").alias("rows"))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(offset))
    within = Window.partitionBy(shard, part).orderBy(*order)
    return (
        placed.withColumn(into, F.row_number().over(within))
        .join(offsets, [shard, part])
        .withColumn(into, F.col(offset) + F.col(into) - 1)
        .drop(offset, part)
    )


def write_shards(df: DataFrame, path: str, key: str, shards: int) -> None:
    """Write ``df`` as Parquet with one folder ``shard=<n>`` per shard."""
    df.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document, its place there, and its shard when one more is added.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    numbered = number_in_shards(rows, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
