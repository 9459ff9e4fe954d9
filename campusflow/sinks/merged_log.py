"""The merged log as a stored table that can be read at one width after new columns appeared.

A site's merged layout changes when a file brings a new header name, or when a late file
sorts before earlier ones.  Rows are therefore stored by site and day with the header of
their own file, and the headers, one row per file, in a small table beside them.  Reading
takes the layout of all stored headers and aligns the rows to it, so partitions that were
written long ago have the same columns as new ones and never need to be rewritten.

A table of whole days has one folder per site and day, so that each can be replaced.  A
table that rows are added to has one folder per day, and inside it files that each hold a
range of sites: many small sites then share a file, and adding rows writes only these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators.common import snapshot
from campusflow.operators.logs import aligned_rows, landed_once, merged_layout
from campusflow.sinks.files import write_partitioned
from campusflow.streaming.store import partition_column, read_output

COLUMNS = ["site", "day", "path", "row_no", "landed_at", "header", "cells"]

ROW_SCHEMA = "path string, row_no bigint, landed_at timestamp, header array<string>, cells array<string>, site string, day date"


def headers_path(path: str) -> str:
    """Folder of the headers that belong to the merged log at ``path``."""
    return path.rstrip("/") + "_headers"


def write_merged_log(rows: DataFrame, path: str) -> None:
    """Store log rows at ``path``, replacing the sites' days that ``rows`` holds and leaving all others.

    ``rows`` must hold these days whole.  The same rows written again change nothing.
    """
    once = snapshot(landed_once(rows.select(*COLUMNS)), "merged-rows")
    by = ["site", "day"]
    if partition_column(rows.sparkSession, path) == "day":
        # Other sites share the folders of these days and are kept.
        stored = read_output(rows.sparkSession, path, ROW_SCHEMA).join(once.select("day").distinct(), "day", "left_semi")
        others = stored.join(once.select("site", "day").distinct(), ["site", "day"], "left_anti")
        once, by = snapshot(once.unionByName(others), "merged-rows"), ["day"]
    write_partitioned(once.select("site", "day", "path", "header").distinct(), headers_path(path), by)
    write_partitioned(once, path, by)


def add_to_merged_log(rows: DataFrame, path: str) -> None:
    """Add log rows to the table at ``path``, in any order and any number of times.

    Stored rows are neither read nor written again.  A row that was added twice is stored
    twice and read once.  In a table of whole days, the days that ``rows`` touches are merged.
    """
    fresh = rows.select(*COLUMNS)
    if partition_column(rows.sparkSession, path) == "site":
        fresh = snapshot(fresh, "landed-rows")
        stored = read_output(rows.sparkSession, path, ROW_SCHEMA)
        same_days = stored.join(fresh.select("site", "day").distinct(), ["site", "day"], "left_semi")
        write_merged_log(same_days.unionByName(fresh), path)
        return
    headers = fresh.select("site", "day", "path", "header").distinct()
    # The headers go first: a stop between the two writes leaves no row without its header.
    for part, folder in ((headers, headers_path(path)), (fresh, path)):
        ranges = part.repartitionByRange("day", "site").sortWithinPartitions("day", "site")
        ranges.write.mode("append").partitionBy("day").parquet(folder)


def read_merged_log(spark: SparkSession, path: str) -> DataFrame:
    """``site, day, path, row_no, landed_at, cells`` of all stored rows, in each site's present layout."""
    headers = spark.read.schema("path string, header array<string>, site string, day date").parquet(headers_path(path))
    return aligned_rows(spark.read.schema(ROW_SCHEMA).parquet(path), merged_layout(headers))
