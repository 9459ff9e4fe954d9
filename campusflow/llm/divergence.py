"""How the sources of each language differ in their vocabulary, over all terms that matter.

A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower case.  A
language keeps the terms that occur in at least a few of its documents.  Most distinct
terms of a large collection occur in one document only, so they are found by iceberg
refinement: documents are counted per byte prefix of their terms, prefixes in too few
documents are discarded, and only terms below the others are looked at again with longer
prefixes, until whole terms remain.  Rare terms are thus neither shuffled nor stored.

What survives a level is passed on as a bitmap of fixed size.  It lets some discarded
prefixes through when it fills up; the last level counts whole terms, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.texts import bitmap, blocks, bound_batches, mix, stored
from campusflow.sources.tables import read_table

LEVELS = (6,)
# Bits that stand for the surviving prefixes of one level: 16 MB.
FILTER_BITS = 1 << 27
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[ord("a") : ord("z") + 1] = True
_IN_TERM[128:] = True
SCALE = 1_000_000_000


@cache
def _weights(size: int) -> np.ndarray:
    return np.random.default_rng(12).integers(0, 1 << 63, (2, size), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Terms:
    """All terms of a lower-case text, with one or two independent hashes of their prefixes."""

    def __init__(self, text: bytes, hashes: int = 1):
        codes = np.frombuffer(text, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = _IN_TERM[codes]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.sizes = self.ends - self.starts
        # Bytes of all terms side by side, each times a weight that depends on its place in the term.
        self.first = np.cumsum(self.sizes) - self.sizes
        place = np.arange(self.sizes.sum()) - np.repeat(self.first, self.sizes)
        weights = _weights(1 << min(20, int(place.max(initial=0)).bit_length()))
        place &= weights.shape[1] - 1
        codes = codes[inside[1:-1].view(bool)].astype(np.uint64)
        codes += np.uint64(1)
        self.sums = np.zeros((hashes, len(place) + 1), dtype=np.uint64)
        for own, sums in zip(weights, self.sums):
            np.cumsum(own[place] * codes, out=sums[1:])

    def prefixes(self, length: int | None, which: int = 0) -> np.ndarray:
        """64-bit hash of the first ``length`` bytes of each term, or of the whole term."""
        sizes = self.sizes if length is None else np.minimum(self.sizes, length)
        sums = self.sums[which]
        return mix(sums[self.first + sizes] - sums[self.first])


class Survivors:
    """The prefixes of one level that occur in enough documents of a language, and perhaps a few others."""

    def __init__(self, length: int | None, bits: np.ndarray):
        self.length, self.bits = length, bits

    def hold(self, terms: Terms, langs: np.ndarray) -> np.ndarray:
        """For each term whether its prefix survived; ``langs`` has the hash of the term's language."""
        slots = mix(terms.prefixes(self.length) + langs) % np.uint64(FILTER_BITS)
        return (self.bits[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def term_blocks(lang: np.ndarray, texts: list[bytes], known: Survivors | None, hashes: int = 1) -> Iterator[tuple]:
    """Blocks of neighbouring documents: the first one, the joined text, its terms, which of them
    have a surviving prefix, the language hash of each, and the number of terms before each document.
    """
    for first, last, joined, offsets in blocks(texts):
        terms = Terms(joined, hashes)
        edges = np.append(np.searchsorted(terms.starts, offsets), len(terms.starts))
        langs = np.repeat(lang[first:last], np.diff(edges))
        alive = np.ones(len(langs), dtype=bool) if known is None else known.hold(terms, langs)
        yield first, joined, terms, alive, langs, edges


def surviving_prefixes(texts: DataFrame, length: int | None, threshold: int, before: Survivors | None) -> Survivors:
    """The prefixes of up to ``length`` bytes that begin a term in ``threshold`` documents of a language.

    Terms whose shorter prefix is not in ``before`` are passed over.
    """
    known = texts.sparkSession.sparkContext.broadcast(before)

    def count(batches):
        for batch in batches:
            lang = batch.column("lang_hash").to_numpy().astype(np.uint64)
            raw = [text.encode().lower() for text in batch.column("text").to_pylist()]
            found = [np.empty(0, dtype=np.uint64)]
            for _, _, terms, alive, langs, edges in term_blocks(lang, raw, known.value):
                keys = mix(terms.prefixes(length) + langs)
                found += [np.unique(keys[a:b][alive[a:b]]) for a, b in zip(edges[:-1], edges[1:])]
            prefixes, documents = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prefixes.view(np.int64)), pa.array(documents)], ["prefix", "n"])

    columns = texts.select(F.xxhash64("lang").alias("lang_hash"), "text")
    counted = columns.mapInArrow(count, "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n").alias("n"))
    # The lowest bits of a hash are the same whether it is read as signed or not.
    slots = counted.where(F.col("n") >= threshold).select(F.col("prefix").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
    return Survivors(length, bitmap(slots, FILTER_BITS))


def kept_terms(texts: DataFrame, threshold: int, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """(lang, source, term, n, n_lang): occurrences of each kept term in a source and in its whole language.

    ``texts`` has the columns lang, source and text without nulls.  A term is kept when at
    least ``threshold`` documents of the language hold it.
    """
    bound_batches(texts)
    level = None
    for length in (*levels, None):
        level = surviving_prefixes(texts, length, threshold, level)
    known = texts.sparkSession.sparkContext.broadcast(level)

    def count(batches):
        for batch in batches:
            # Documents of one source lie side by side, so that a source's terms are added up here.
            table = batch.to_pandas().sort_values(["lang", "source"], kind="stable", ignore_index=True)
            change = (table["lang"] != table["lang"].shift()) | (table["source"] != table["source"].shift())
            group = change.cumsum().to_numpy()
            raw = [text.encode().lower() for text in table["text"]]
            for first, joined, terms, alive, _, edges in term_blocks(table["lang_hash"].to_numpy().astype(np.uint64), raw, known.value, 2):
                used = np.flatnonzero(alive)
                document = first + np.searchsorted(edges, used, side="right") - 1
                keys, check = terms.prefixes(None)[used], terms.prefixes(None, which=1)[used]
                # Equal terms of one source become neighbours, in the order of their documents.
                order = np.argsort(mix(keys + group[document].astype(np.uint64)), kind="stable")
                used, document, keys, check = used[order], document[order], keys[order], check[order]
                own = group[document]
                differs = lambda *columns: np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(used)]
                new_term = differs(own, keys, check)
                begins = np.flatnonzero(new_term)
                documents = np.add.reduceat((new_term | differs(document)).astype(np.int64), begins) if len(begins) else begins
                places = used[begins]
                rows = table.iloc[document[begins]]
                names = [joined[a:b].decode() for a, b in zip(terms.starts[places], terms.ends[places])]
                counts = np.diff(np.append(begins, len(used)))
                arrays = [pa.array(rows["lang"], pa.string()), pa.array(rows["source"], pa.string()), pa.array(names, pa.string())]
                arrays += [pa.array(counts, pa.int64()), pa.array(documents, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "documents"])

    schema = "lang string, source string, term string, n bigint, documents bigint"
    counted = texts.withColumn("lang_hash", F.xxhash64("lang")).mapInArrow(count, schema).groupBy("lang", "source", "term")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    whole = counted.withColumns({"_documents": F.sum("documents").over(everywhere), "n_lang": F.sum("n").over(everywhere)})
    return stored(whole.where(F.col("_documents") >= threshold).select("lang", "source", "term", "n", "n_lang"), "kept-terms")


def smoothed(count: Column, total: Column) -> Column:
    """The share of a term with ``count`` occurrences, in billionths; ``total`` includes one for each kept term."""
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 1), total.cast("decimal(20,0)"))


def surprise(p: Column, q: Column) -> Column:
    """Chi-square contribution of a share ``p`` where ``q`` was expected."""
    return F.call_function("div", (p - q) * (p - q), q)


def compare_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): divergence of each source from each other one of its language.

    The sum runs over all kept terms of the language, but only terms that occur in both
    sources are joined.  Terms of one source alone are summed by their count, of which there
    are few different ones, and terms of neither all contribute the same.
    """
    mine = groups.select("lang", "source", "vocabulary", "total", "own", F.col("least").alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("own").alias("item_own"), F.col("least").alias("q0"))
    pairs = mine.join(other, "lang").where("source != item")

    x = terms.select("lang", "term", "source", "p", F.col("least").alias("p0"))
    y = terms.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("least").alias("q0"))
    common = x.join(y, ["lang", "term"]).where("source != item")
    gain = surprise(F.col("p"), F.col("q")) - surprise(F.col("p"), F.col("q0")) - surprise(F.col("p0"), F.col("q"))
    both = common.groupBy("lang", "source", "item").agg(F.sum(gain).alias("gain"), F.count("*").alias("shared"))

    levels = stored(terms.groupBy("lang", "source", "p").agg(F.count("*").alias("n")), "term-levels")
    left = levels.join(other.select("lang", "item", "q0"), "lang").where("source != item")
    left = left.groupBy("lang", "source", "item").agg(F.sum(F.col("n") * surprise(F.col("p"), F.col("q0"))).alias("left"))
    right = levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n")
    right = right.join(mine.select("lang", "source", "p0"), "lang").where("source != item")
    right = right.groupBy("lang", "source", "item").agg(F.sum(F.col("n") * surprise(F.col("p0"), F.col("q"))).alias("right"))

    keys = ["lang", "source", "item"]
    all_parts = pairs.join(both, keys, "left").join(left, keys, "left").join(right, keys, "left").na.fill(0)
    neither = F.col("vocabulary") - F.col("own") - F.col("item_own") + F.col("shared")
    value = F.col("gain") + F.col("left") + F.col("right") + neither * surprise(F.col("p0"), F.col("q0"))
    return all_parts.select(*keys, F.when(F.col("vocabulary") > 0, value).otherwise(0).cast("long").alias("value"))


def audit_sources(df: DataFrame, threshold: int = 3, top: int = 200, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language diverge.

    ``part`` 'pair' has each other source of the language as ``item`` and the divergence
    from it as ``value``.  'term' has the ``top`` terms that the source uses more than its
    language, with their contribution.  ``rank`` counts from 1 per source and part, by value
    downwards and then by item.  Shares are in billionths, smoothed by one occurrence of
    each kept term, and all arithmetic is on whole numbers.

    ``df`` has the columns text, lang and source; nulls count as '', other columns are
    ignored, repeated rows count as documents of their own, and long texts are used whole.
    A source without any term is compared like the others; an empty table gives no rows.
    """
    texts = df.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = kept_terms(texts, threshold, levels)
    vocabulary = counts.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.sum("n").alias("n_all"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own"))
    known = texts.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(own, ["lang", "source"], "left").na.fill(0)
    # A language without kept terms has no shares; 1 keeps the division defined.
    known = known.withColumn("total", F.greatest(F.col("total") + F.col("vocabulary"), F.lit(1)))
    groups = stored(known.withColumn("least", smoothed(F.lit(0), F.col("total"))), "source-groups")

    facts = groups.select("lang", "source", "total", "least", (F.col("n_all") + F.col("vocabulary")).alias("lang_total"))
    terms = counts.join(facts, ["lang", "source"]).withColumn("p", smoothed(F.col("n"), F.col("total")))
    terms = stored(terms.withColumn("expected", smoothed(F.col("n_lang"), F.col("lang_total"))), "term-shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compare_sources(terms, groups).withColumn("rank", F.row_number().over(ranked))
    typical = terms.where("p > expected").select(
        "lang", "source", F.col("term").alias("item"), surprise(F.col("p"), F.col("expected")).alias("value")
    )
    typical = typical.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(typical.select(*columns("term")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of each source of the documents from the others of its language, and its typical terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))
