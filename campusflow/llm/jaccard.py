"""Link texts whose sets of word n-grams are alike, exactly, by regions around pivots.

The Jaccard distance is a metric, but unrelated texts are all at distance 1 from each
other, so regions around arbitrary pivots would overlap completely.  Regions are
therefore opened by shingles: a text lies in the region of each of its rarest shingles,
as many as two similar texts need to be sure to meet.  In every region the text that is
most central becomes the pivot, and each other text is compared with one pivot.  Texts
linked to a pivot form a cell.  There is one such pass.  What is left is compared pair by
pair: members of different cells in a region, as far as sizes, places of the shared shingle
and the triangle inequality around their pivot allow them to be similar.  A region of many
texts that are alike but not similar enough to link thus gives pairs by the square of its size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from campusflow.llm.texts import blocks, bound_batches, sieve, stored, windows, with_text_column, word_hashes
from campusflow.sources.tables import read_table

# Frequencies are summed over so many hash slots, whatever the size of the data.
WORD_SLOTS, SHINGLE_SLOTS = 1 << 17, 1 << 18
# Parts into which hashes cut a set; the counts per part bound the difference of two sets.
PARTS = 512
PROFILE = "struct<node:bigint,size:bigint,parts:binary,rarest:array<bigint>>"


@dataclass
class Rarity:
    """Orders shingles: those that many texts repeat come last, those of rare words first."""

    words: np.ndarray  # 0 to 511, by the logarithm of the word slot's frequency
    shingles: np.ndarray  # 0 to 7, by how many times its fair share the shingle slot holds

    def ranks(self, hashes: np.ndarray, runs: np.ndarray, size: int) -> np.ndarray:
        """Rank of every run of ``size`` words; equal runs have equal ranks in all texts."""
        level = self.words[_slots(hashes, WORD_SLOTS)]
        rare = sum(level[i : i + len(runs)] for i in range(size)) // size
        high = self.shingles[_slots(runs, SHINGLE_SLOTS)] << 60 | rare << 51
        return high.astype(np.uint64) | runs >> np.uint64(13)


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes & np.uint64(slots - 1)).astype(np.int64)


def measure_rarity(df: DataFrame, words: int, text: str = "text") -> Rarity:
    """Count the words and shingles of all texts of ``df``, by hash slot."""

    def count(batches):
        total = np.zeros(WORD_SLOTS + SHINGLE_SLOTS, dtype=np.int64)
        for batch in batches:
            for _, _, joined, _ in blocks([(t or "").encode().lower() for t in batch.column(0).to_pylist()]):
                hashes = word_hashes(joined)[0]
                total[:WORD_SLOTS] += np.bincount(_slots(hashes, WORD_SLOTS), minlength=WORD_SLOTS)
                total[WORD_SLOTS:] += np.bincount(_slots(windows(hashes, words), SHINGLE_SLOTS), minlength=SHINGLE_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    bound_batches(df)
    slots = df.select(text).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    total = np.zeros(WORD_SLOTS + SHINGLE_SLOTS, dtype=np.int64)
    found = slots.toArrow()
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    by_word, by_shingle = total[:WORD_SLOTS], total[WORD_SLOTS:]
    fair = max(1.0, by_shingle.mean())
    return Rarity(
        np.minimum(np.log2(by_word + 1) * 12, 511).astype(np.int64),
        np.clip(np.log2(np.maximum(by_shingle / fair, 1)), 0, 7).astype(np.int64),
    )


def shingle_sets(texts: list[str], words: int, rarity: Rarity | None = None):
    """Yield each text's sorted distinct shingle hashes, and the same shingles as ranks.

    Case of A-Z is ignored.  A text with fewer than ``words`` words is one shingle, one
    without words has none.  Ranks are None without ``rarity``.
    """
    raw = [t.encode().lower() for t in texts]
    for first, last, joined, offsets in blocks(raw):
        hashes, starts, _ = word_hashes(joined)
        edges = np.append(np.searchsorted(starts, offsets), len(hashes))
        runs = windows(hashes, words)
        ranks = rarity.ranks(hashes, runs, words) if rarity else None
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a >= words:
                own = slice(a, b - words + 1)
                yield np.unique(runs[own]), np.unique(ranks[own]) if rarity else None
            else:
                whole = windows(hashes[a:b], b - a) if b > a else hashes[:0]
                yield whole, whole >> np.uint64(13)


def shortest_overlap(size: Column, other: Column, percent: int) -> Column:
    """Fewest common shingles of two sets of these sizes that are similar enough."""
    return F.ceil((size + other) * percent / (100 + percent) - 1e-9)


def profiles(df: DataFrame, words: int, percent: int, text: str = "text") -> DataFrame:
    """``df`` with ``node``, a hash of each text's shingle set, its ``size``, ``parts`` and rarest shingles.

    Two sets of similarity ``percent`` share one of their size - ceil(percent * size) + 1
    rarest shingles, whatever the order by which rareness is told.
    """
    rarity = df.sparkSession.sparkContext.broadcast(measure_rarity(df, words, text))

    def profile(texts: list[str]) -> pa.Array:
        nodes, sizes, parts, rarest = [], [], [], []
        for shingles, ranks in shingle_sets(texts, words, rarity.value):
            size = len(shingles)
            nodes.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True))
            sizes.append(size)
            counts = np.bincount((shingles % np.uint64(PARTS)).astype(np.int64), minlength=PARTS)
            parts.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            rarest.append(ranks[: size + (-percent * size) // 100 + 1 if size else 0].astype(np.int64))
        fields = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
        fields += [pa.array(parts, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["node", "size", "parts", "rarest"])

    return with_text_column(df, "_profile", profile, PROFILE, text).select("*", "_profile.*").drop("_profile")


@F.arrow_udf(LongType())
def least_difference(left: pa.Array, right: pa.Array) -> pa.Array:
    """How far the counts of two sets' parts are apart in all; the sets differ by at least as much."""
    gaps = [np.abs(np.frombuffer(x, np.uint8).astype(np.int64) - np.frombuffer(y, np.uint8)).sum() for x, y in zip(left.to_pylist(), right.to_pylist())]
    return pa.array(gaps, pa.int64())


def similarity(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``pairs`` (a, b) of nodes with ``shared`` and ``either``, the sizes of intersection and union.

    ``nodes`` names a ``row`` of ``texts`` for each node.
    """
    used = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "row")
    likely = sieve(texts, F.col("row.text_hash"), used.select("row.text_hash"))
    found = stored(likely.join(used, "row").dropDuplicates(["row"]).select("node", "text"), "texts")

    @F.arrow_udf("struct<shared:bigint,either:bigint>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = zip(shingle_sets(left.to_pylist(), words), shingle_sets(right.to_pylist(), words))
        sizes = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for (x, _), (y, _) in sets]
        shared = np.array([s for s, _ in sizes], dtype=np.int64)
        total = np.array([t for _, t in sizes], dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(shared), pa.array(total - shared)], ["shared", "either"])

    left, right = (found.select(F.col("node").alias(n), F.col("text").alias(f"_{n}")) for n in "ab")
    joined = pairs.join(left, "a").join(right, "b")
    return joined.withColumn("_sizes", compare("_a", "_b")).select(*pairs.columns, "_sizes.*")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node within reach.

    Alternates two steps: each node hands its larger neighbours, then its smaller ones, to
    the smallest neighbour, until every node hangs on its root.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a > b").distinct(), "links")


def link_sets(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All connected nodes of ``rows`` (``row`` and the columns of :func:`profiles`) as (node, root).

    ``texts`` holds the ``text`` of each ``row``.
    """
    places = rows.select("node", "size", F.posexplode("rarest").alias("at", "shingle"))
    shared = places.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    regions = stored(places.join(shared.select("shingle"), "shingle").distinct(), "regions")

    nodes = stored(rows.groupBy("node", "size").agg(F.min("row").alias("row"), F.first("parts").alias("parts")), "nodes")
    near = lambda x, y: (F.least(x["size"] - x["at"], y["size"] - y["at"]) >= shortest_overlap(x["size"], y["size"], percent))

    # Compare each node with the pivot that it meets most often.
    central = regions.groupBy("shingle").agg(F.min(F.struct("at", "node", "size")).alias("pivot"))
    met = regions.join(central, "shingle").where(F.col("node") != F.col("pivot.node"))
    met = met.where(F.least("size", "pivot.size") * 100 >= F.greatest("size", "pivot.size") * percent)
    votes = met.groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b")).count()
    nearest = votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    measured = stored(similarity(stored(nearest, "nearest"), nodes, texts, words), "pivots")
    linked = F.col("shared") * 100 >= F.col("either") * percent
    links = measured.where(linked).select("a", "b")
    cells = components(links)

    # What is left: members of different cells that may still be similar.
    distance = measured.select(F.col("a").alias("node"), F.col("b").alias("pivot"), (1 - F.col("shared") / F.col("either")).alias("far"))
    own = distance.select(F.col("pivot").alias("node"), "pivot", F.lit(0.0).alias("far")).distinct()
    centre = distance.union(own.join(distance, "node", "left_anti"))
    members = stored(
        regions.join(cells, "node", "left").join(centre, "node", "left").withColumn("cell", F.coalesce("root", "node")).drop("root"),
        "members",
    )
    # The smaller set of a pair holds the shared shingle among even fewer rarest ones.
    core = members.where(F.col("at") <= F.col("size") - shortest_overlap(F.col("size"), F.col("size"), percent))
    groups = core.groupBy("shingle", "cell", "size").agg(F.min("at").alias("at")).alias("x")
    y = members.alias("y")
    col = lambda side: {name: F.col(f"{side}.{name}") for name in ("shingle", "cell", "size", "at", "node", "pivot", "far")}
    X, Y = col("x"), col("y")
    apart = (X["shingle"] == Y["shingle"]) & (X["cell"] != Y["cell"]) & (X["size"] <= Y["size"])
    fits = (X["size"] * 100 >= Y["size"] * percent) & near(X, Y)
    facing = groups.join(y, apart & fits).select("y.*", X["cell"].alias("other_cell"), X["size"].alias("other_size")).alias("y")
    same_group = (X["shingle"] == Y["shingle"]) & (X["cell"] == F.col("y.other_cell")) & (X["size"] == F.col("y.other_size"))
    window = ~F.coalesce((X["pivot"] == Y["pivot"]) & (F.abs(X["far"] - Y["far"]) > 1 - percent / 100 + 1e-9), F.lit(False))
    left = core.alias("x").join(facing, same_group & near(X, Y) & window)
    pairs = left.select(F.least(X["node"], Y["node"]).alias("a"), F.greatest(X["node"], Y["node"]).alias("b")).distinct()
    # Sets differ by at least as much as the counts of their parts.
    side = lambda n: nodes.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("parts").alias(f"parts_{n}"))
    most = (F.col("size_a") + F.col("size_b") - least_difference("parts_a", "parts_b")) / 2
    possible = pairs.join(side("a"), "a").join(side("b"), "b").where(most >= shortest_overlap(F.col("size_a"), F.col("size_b"), percent))
    more = similarity(stored(possible.select("a", "b"), "pairs"), nodes, texts, words).where(linked).select("a", "b")
    return components(links.union(more))


def group_similar(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``group``.

    Two texts link when they share at least ``percent`` % of their distinct shingles of
    ``words`` words.  ``component_id`` is the smallest ``key`` reachable by links, the row's
    own included, and ``n_shingles`` the size of the text's set.  ``group`` tells groups apart
    even where keys are null or repeat.  Texts without words, null
    ones included, have no shingles and link with nothing.  Other columns are ignored.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    texts = df.select(row.alias("row"), F.col(text).alias("text"))
    light = stored(profiles(texts, words, percent).drop("text"), "profiles")
    rows = light.where("size > 0")
    roots = link_sets(rows, texts, words, percent)
    rooted = rows.select("row", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("row.key").alias("component_id"))
    grouped = rooted.join(smallest, "root").select("row", "size", "component_id", "root")
    alone = light.where("size = 0").select("row", "size", F.col("row.key").alias("component_id"), F.lit(None).alias("root"))
    return grouped.union(alone).select(
        F.col("row.key").alias(key), "row.text_hash", F.col("size").alias("n_shingles"), "component_id", F.col("root").alias("group")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    grouped = group_similar(read_table(spark, data_dir, "documents"), words=4, percent=85)
    return grouped.select("doc_id", "n_shingles", "component_id")
