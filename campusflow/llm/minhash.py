"""Groups of near copies by min-max hashing, with every link confirmed on the full sets.

A text is the set of its word shingles.  Under each of a number of random orders of all
shingles, both the first and the last shingle of the set are kept, so half as many orders
have to be evaluated as with minima alone, and the two values vary less than two minima.
Neighbouring values form bands; two sets that are alike share at least one whole band, so
only sets in one bucket of a band are compared:

1. Sets of equal shingles are one node, however many copies there are.
2. Each node is compared with two pivots of each of its buckets.  This joins the large
   groups, at a cost in proportion to the number of nodes.
3. Nodes of a bucket that are still in different groups are compared with each other, in
   blocks of bounded size, by how many shingles fall into each of ``PARTS`` classes.  The
   counts bound the similarity from above, so nothing is lost, and only pairs within the
   bound are emitted.  A bucket of very many texts that are alike, but too different to
   link, still costs time by the square of its size.

With ``BANDS`` bands of ``ROWS`` values, two sets of similarity 0.8 miss each other with a
probability of 5 in 100 million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.jaccard import PARTS, components, least_difference, shingle_sets, shortest_overlap, similarity
from campusflow.llm.texts import mix, stored, with_text_column
from campusflow.sources.tables import read_table

BANDS, ROWS = 32, 4
# Nodes of one bucket that are compared at once.
BLOCK = 512
SIGNATURE = "struct<node:bigint,size:bigint,parts:binary,buckets:array<bigint>>"


def _odd_numbers(count: int) -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_values(shingles: np.ndarray, starts: np.ndarray, orders: int) -> np.ndarray:
    """First and last value of each set under ``orders`` random orders, one row per set.

    The sets lie one after another in ``shingles``, each beginning at one of ``starts`` and
    none of them empty.  An order is that of the hashes multiplied by an odd number.
    """
    values = np.empty((len(starts), 2 * orders), dtype=np.uint64)
    for i, factor in enumerate(_odd_numbers(orders)):
        placed = shingles * factor
        values[:, 2 * i] = np.minimum.reduceat(placed, starts)
        values[:, 2 * i + 1] = np.maximum.reduceat(placed, starts)
    return values


def bucket_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band, from the band's number and its ``rows`` values."""
    factors = _odd_numbers(rows)
    sums = (values.reshape(len(values), bands, rows) * factors).sum(axis=2, dtype=np.uint64)
    return mix(sums + np.arange(bands, dtype=np.uint64))


def signatures(df: DataFrame, words: int, text: str = "text", bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``df`` with ``node``, a hash of each text's shingle set, its ``size``, ``parts`` and ``buckets``."""

    def sign(texts: list[str]) -> pa.Array:
        sets = [shingles for shingles, _ in shingle_sets(texts, words)]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        used = np.flatnonzero(sizes)
        keys = np.empty((0, bands), dtype=np.uint64)
        if len(used):
            starts = np.append(0, np.cumsum(sizes[used])[:-1])
            keys = bucket_keys(min_max_values(np.concatenate(sets), starts, bands * rows // 2), bands, rows)
        nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
        counts = (np.bincount((s % np.uint64(PARTS)).astype(np.int64), minlength=PARTS) for s in sets)
        parts = [np.minimum(c, 255).astype(np.uint8).tobytes() for c in counts]
        ends = np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))).astype(np.int32)
        buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().astype(np.int64)))
        fields = [pa.array(nodes, pa.int64()), pa.array(sizes), pa.array(parts, pa.binary()), buckets]
        return pa.StructArray.from_arrays(fields, ["node", "size", "parts", "buckets"])

    return with_text_column(df, "_signature", sign, SIGNATURE, text).select("*", "_signature.*").drop("_signature")


def alike_in_size(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets of these sizes can reach the similarity ``percent``."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def pivot_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a node and a pivot of one of its buckets that can still be similar."""
    facing = members.select("node", F.explode(F.array("low", "high")).alias("pivot")).where("node != pivot")
    pairs = stored(facing.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct(), "pivot-pairs")
    used = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    for side in "ab":
        own = used.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("parts").alias(f"parts_{side}"))
        pairs = pairs.join(own, side)
    most = (F.col("size_a") + F.col("size_b") - least_difference("parts_a", "parts_b")) / 2
    fits = alike_in_size(F.col("size_a"), F.col("size_b"), percent)
    return pairs.where(fits).where(most >= shortest_overlap(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def pairs_between_groups(members: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, are in different groups and can still be similar."""
    grouped = members.select("bucket", "node").join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    sizes = grouped.groupBy("bucket").agg(F.min("root").alias("_lo"), F.max("root").alias("_hi"), F.count("*").alias("_n"))
    open_ = stored(sizes.where("_lo < _hi").select("bucket", F.ceil(F.col("_n") / BLOCK).cast("int").alias("blocks")), "open-buckets")
    # Each pair of blocks of a bucket is one group; a node goes to every group of its block.
    placed = grouped.join(open_, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    copies = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = copies.select(
        "node", "root", "block", F.xxhash64("bucket", F.least("block", "_other"), F.greatest("block", "_other")).alias("cell")
    )
    described = cells.join(nodes.select("node", "size", "parts"), "node")

    def compare(table: pa.Table) -> pa.Table:
        node, root, block, size = (table[c].to_numpy() for c in ("node", "root", "block", "size"))
        parts = np.frombuffer(b"".join(table["parts"].to_pylist()), np.uint8).reshape(-1, PARTS)
        across = block.min() < block.max()
        left, right = [], []
        for i in range(len(node) - 1):
            rest = slice(i + 1, None)
            total = size[rest] + size[i]
            fits = (root[rest] != root[i]) & (100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i]))
            if across:
                fits &= block[rest] != block[i]
            others = np.flatnonzero(fits)
            theirs = parts[i + 1 + others]
            apart = (np.maximum(theirs, parts[i]) - np.minimum(theirs, parts[i])).sum(axis=1, dtype=np.int64)
            # Similar sets of sizes x and y share at least percent * (x + y) / (100 + percent) shingles.
            near = others[(total[others] - apart) * (100 + percent) >= 2 * percent * total[others]]
            left.append(np.full(len(near), node[i]))
            right.append(node[i + 1 + near])
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return described.groupBy("cell").applyInArrow(compare, "a bigint, b bigint").distinct()


def link_nodes(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All linked nodes as (node, root), by the buckets of ``nodes``; ``texts`` has the ``text`` of each ``row``."""
    places = nodes.select("node", F.explode("buckets").alias("bucket"))
    ends = places.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(places.join(stored(ends, "shared-buckets"), "bucket"), "members")
    linked = F.col("shared") * 100 >= F.col("either") * percent

    def confirm(pairs: DataFrame) -> DataFrame:
        return stored(similarity(stored(pairs, "pairs"), nodes, texts, words).where(linked).select("a", "b"), "confirmed")

    links = confirm(pivot_pairs(members, nodes, percent))
    more = confirm(pairs_between_groups(members, nodes, components(links), percent))
    return components(links.union(more))


def group_near_copies(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts link when they share at least ``percent`` % of their distinct shingles of
    ``words`` words; only the case of A-Z is ignored.  A text with fewer words is one
    shingle.  ``component_id`` is the smallest ``key`` reachable by links, the row's own
    included; ``kept`` tells whether it is the row's own.  Null, empty and wordless texts
    have no shingles and link with nothing.  Rows with a null key are grouped like all
    others and are never kept.  Long texts are used whole; other columns are ignored.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    texts = df.select(row.alias("row"), F.col(text).alias("text"))
    rows = stored(signatures(texts, words).drop("text"), "signatures")
    first = [F.first(c).alias(c) for c in ("size", "parts", "buckets")]
    copies = rows.where("size > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("row.key").alias("least"), F.count("*").alias("copies"), *first)
    nodes = stored(copies, "nodes")
    roots = link_nodes(nodes, texts, words, percent)

    rooted = nodes.select("node", "least", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("node", "copies", "component_id"), "named")
    # At most a hundred nodes hold over 1 % of the rows each; these alone are broadcast.
    many = F.col("copies") > (named.agg(F.sum("copies")).first()[0] or 0) / 100
    light = rows.select("row.key", "node", "size")
    frequent = F.broadcast(named.where(many).drop("copies"))
    found = light.where("size > 0").join(frequent, "node").unionByName(
        light.where("size > 0").join(frequent, "node", "left_anti").join(named.where(~many).drop("copies"), "node")
    )
    alone = light.where("size = 0").withColumn("component_id", F.col("key"))
    return found.unionByName(alone).select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, and the one kept of each."""
    return group_near_copies(read_table(spark, data_dir, "documents"), words=4)
