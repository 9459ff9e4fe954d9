"""Find benchmark items inside long documents, with DataFrame functions alone.

Items are grouped by size.  Each keeps a bottom-k MinHash sketch: its shingles with the
smallest hashes.  k follows from the size so that a document which contains enough of
the item must hold one of them.  Documents are therefore searched for sketch shingles
only, and each pair found is then verified by exact shingle containment.  An item of
fewer than five words is one shingle of just these words; documents are cut into runs of
each such length that occurs among the items, so short items are found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import stored
from campusflow.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_list(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, *sizes: int) -> Column:
    """Hashes of all runs of words of ``text`` with one of these ``sizes``."""

    def runs(words: Column) -> Column:
        run = lambda size: lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
        starts = lambda size: F.sequence(F.lit(0), F.size(words) - size)
        found = [F.when(F.size(words) >= n, F.transform(starts(n), run(n))).otherwise(F.array().cast("array<bigint>")) for n in sizes]
        return F.concat(*found)

    # Binding the words in a one-element array keeps them from being split anew for each run.
    return F.transform(F.array(word_list(text)), runs)[0]


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per item text and shingle: (item_id, item_hash, words, n_shingles, shingle, in_sketch).

    ``words`` is the length of its shingles.  Of n shingles, a document that holds at least
    ceil(containment * n) misses at most the rest, so the smallest n - ceil(containment * n) + 1
    hashes always include a hit.
    """
    listed = items.select("item_id", "text").withColumn("words", F.least(F.size(word_list(F.col("text"))), F.lit(SHINGLE_WORDS)))
    own = F.coalesce(*[F.when(F.col("words") == n, shingles(F.col("text"), n)) for n in range(1, SHINGLE_WORDS + 1)])
    listed = listed.where("words > 0").withColumn("shingles", F.array_sort(F.array_distinct(own)))
    sized = listed.withColumn("n_shingles", F.size("shingles")).select(
        "item_id", F.xxhash64("text").alias("item_hash"), "words", "n_shingles", F.posexplode("shingles").alias("at", "shingle")
    )
    sketch = F.col("n_shingles") - F.ceil(F.col("n_shingles") * F.lit(containment) - 1e-9) + 1
    return sized.withColumn("in_sketch", F.col("at") < sketch).drop("at")


def find_contamination(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``containment`` of the item's shingles.

    Also returns ``text_hash`` of the document (xxhash64), ``n_shingles`` of the item and
    ``n_found`` of them in the document.  Documents need ``doc_id`` and ``text``, items
    ``item_id`` and ``text``; other columns are ignored.  Rows are told apart by id and text,
    on both sides: repeated rows give one pair, and rows with one id but different texts are
    judged each on its own.  Null, empty and wordless texts match nothing.  Long texts are
    searched whole.
    """
    sketches = stored(item_sketches(items.select("item_id", "text").distinct(), containment), "item-sketches")
    lengths = sorted(row.words for row in sketches.select("words").distinct().collect()) or [SHINGLE_WORDS]
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    exploded = texts.select("doc_id", "text_hash", F.explode(shingles(F.col("text"), *lengths)).alias("shingle"))
    wanted = sketches.where("in_sketch").select("item_id", "item_hash", "shingle")
    pairs = stored(exploded.join(wanted, "shingle").drop("shingle").distinct(), "suspects")

    # Only the documents and shingles of the pairs found are compared.
    suspects = pairs.select("doc_id", "text_hash").distinct()
    same = texts["doc_id"].eqNullSafe(suspects["doc_id"]) & (texts["text_hash"] == suspects["text_hash"])
    again = texts.join(suspects, same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    held = again.select("doc_id", "text_hash", F.explode(F.array_distinct(shingles(F.col("text"), *lengths))).alias("shingle"))
    item = (pairs["item_hash"] == sketches["item_hash"]) & pairs["item_id"].eqNullSafe(sketches["item_id"])
    needed = pairs.join(sketches, item).select(pairs["*"], "n_shingles", "shingle").alias("n")
    found = needed.join(
        held.alias("h"),
        F.col("n.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("n.text_hash") == F.col("h.text_hash")) & (F.col("n.shingle") == F.col("h.shingle")),
    )
    counted = found.groupBy("n.doc_id", "n.text_hash", "n.item_id", "n.item_hash", "n_shingles").agg(F.count("*").alias("n_found"))
    enough = counted.where(F.col("n_found") >= F.ceil(F.col("n_shingles") * F.lit(containment) - 1e-9))
    return enough.drop("item_hash").distinct()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains, with the share of the item found."""
    pairs = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return pairs.select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))
