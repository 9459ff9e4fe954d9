"""Score texts with an n-gram language model of the whole collection, by stupid backoff.

Texts are dealt into chunks.  Each chunk counts its distinct n-grams and sends them to
count tables that are partitioned by hash; the tables answer with the counts in the
whole collection, which are joined back to the n-grams of each text and summed.  An
n-gram that stands in every text is sent once per chunk, so it makes no task large.
Most long n-grams stand in one chunk only, so the tables answer with the counts in the
other chunks: those are nearly all 0 and take little room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import SLICE_BYTES, blocks, bound_batches, windows, word_hashes
from campusflow.sources.tables import read_table

# Words in the longest n-grams.
ORDER = 3
BACKOFF = 0.4
# Bytes of text in a chunk, and so about the size of one part of the count tables.
CHUNK_BYTES = 16 << 20
# Bits in the hash of an n-gram.  Hashes are most of what is shuffled, and with 56 bits one
# unseen n-gram in several thousand is taken for a seen one even among ten million million.
HASH_BITS = 56
SLICES = 16


def packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes of equal rank, one rank after the other, which compress better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The values given to ``packed``, as unsigned integers."""
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def in_batches(table: pa.Table) -> pa.Table:
    """The same rows in batches of about ``SLICE_BYTES``, since each is copied whole between processes."""
    rows = max(1, table.num_rows * SLICE_BYTES // max(1, table.nbytes))
    return pa.Table.from_batches(table.to_batches(max_chunksize=rows), table.schema)


def text_ngrams(texts: list[str | None], order: int) -> Iterator[list[np.ndarray]]:
    """For each text, the hashes of its n-grams of 1 to ``order`` words."""
    raw = [(t or "").encode().lower() for t in texts]
    for _, _, joined, offsets in blocks(raw):
        hashes, starts, _ = word_hashes(joined)
        edges = np.append(np.searchsorted(starts, offsets), len(hashes))
        runs = [windows(hashes, size) >> np.uint64(64 - HASH_BITS) for size in range(1, order + 1)]
        for a, b in zip(edges[:-1], edges[1:]):
            yield [run[a : max(a, b - size)] for size, run in enumerate(runs)]


def _chunk_ngrams(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of all ``texts``, and how often each occurs."""
    grams = np.concatenate([part for text in text_ngrams(texts, order) for part in text])
    grams.sort()
    first = np.ones(len(grams), dtype=bool)
    first[1:] = grams[1:] != grams[:-1]
    starts = np.flatnonzero(first)
    return grams[starts], np.diff(starts, append=len(grams))


def count_chunk(order: int, parts: int):
    """Distinct n-grams of a chunk and their counts, cut by hash into ``parts`` pieces."""

    def count(chunk: pa.Table) -> pa.Table:
        grams, counts = _chunk_ngrams(chunk["text"].to_pylist(), order)
        part = ((grams >> np.uint64(HASH_BITS - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        used, starts = np.unique(part, return_index=True)
        ends = np.append(starts[1:], len(grams))
        steps = pa.array((packed(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)), pa.binary())
        del grams
        times = pa.array((packed(counts[a:b]) for a, b in zip(starts, ends)), pa.binary())
        number = np.repeat(chunk["chunk"].to_numpy()[:1], len(used))
        return in_batches(pa.table({"part": used, "chunk": number, "steps": steps, "counts": times}))

    return count


def total_counts(pieces: pa.Table) -> pa.Table:
    """One part of the count tables: for each piece's n-grams, their counts in all other chunks.

    The part is worked through in ``SLICES`` ranges of hashes, which bounds the memory for sorting.
    """
    grams = [np.cumsum(unpacked(s), dtype=np.uint64) for s in pieces["steps"].to_pylist()]
    counts = [unpacked(c) for c in pieces["counts"].to_pylist()]
    low, high = min(g[0] for g in grams), max(g[-1] for g in grams)
    borders = low + (high - low) // np.uint64(SLICES) * np.arange(1, SLICES, dtype=np.uint64)
    cuts = [[0, *np.searchsorted(g, borders).tolist(), len(g)] for g in grams]
    for k in range(SLICES):
        ranges = [slice(cut[k], cut[k + 1]) for cut in cuts]
        own = np.concatenate([c[r] for c, r in zip(counts, ranges)])
        _, place = np.unique(np.concatenate([g[r] for g, r in zip(grams, ranges)]), return_inverse=True)
        others = np.bincount(place, weights=own).astype(np.uint64)[place] - own
        ends = np.cumsum([r.stop - r.start for r in ranges])
        for c, r, answer in zip(counts, ranges, np.split(others, ends[:-1])):
            c[r] = answer
    others = pa.array(map(packed, counts), pa.binary())
    return in_batches(pa.table({"part": pieces["part"], "chunk": pieces["chunk"], "others": others}))


def log_score(grams: list[np.ndarray], known: np.ndarray, totals: np.ndarray, words: int) -> float | None:
    """Mean log10 score of a text's words, with the text's own n-grams taken out of the counts.

    A word's score is the share of its longest known n-gram among those with the same
    history, times 0.4 for every shorter step; an unknown word counts as half a word.
    """
    if not len(grams[0]):
        return None
    counts = []
    for run in grams:
        distinct, place, own = np.unique(run, return_inverse=True, return_counts=True)
        counts.append((totals[np.searchsorted(known, distinct)] - own)[place])
    scores = np.maximum(counts[0], 0.5) / max(1, words - len(grams[0]))
    for size in range(1, len(grams)):
        history = counts[size - 1][: len(counts[size])]
        seen = counts[size] / np.maximum(history, 1)
        scores[size:] = np.where(counts[size] > 0, seen, BACKOFF * scores[size:])
    return float(np.log10(np.minimum(scores, 1)).mean())


def score_texts(df: DataFrame, text: str = "text", key: str = "doc_id", order: int = ORDER) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_words`` and ``score``, the mean log10 score per word.

    The model is made of all other texts.  Texts without words, null ones included, have
    ``n_words`` 0 and a null score; other columns are ignored.
    """
    bound_batches(df)
    in_text = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    size, words = df.agg(F.sum(F.octet_length(text)), F.sum(in_text)).first()
    chunks = max(1, -(-(size or 0) // CHUNK_BYTES))
    place = F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk")
    dealt = df.select(F.col(key).alias("key"), F.col(text).alias("text"), place)
    pieces = dealt.groupBy("chunk").applyInArrow(count_chunk(order, chunks), "part int, chunk bigint, steps binary, counts binary")
    totals = pieces.groupBy("part").applyInArrow(total_counts, "part int, chunk bigint, others binary")

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = texts["text"].to_pylist()
        known, counts = _chunk_ngrams(rows, order)
        done = 0
        for i in np.argsort(answers["part"].to_numpy()):
            others = unpacked(answers["others"][int(i)].as_py()).view(np.int64)
            counts[done : done + len(others)] += others
            done += len(others)
        found = [(len(grams[0]), log_score(grams, known, counts, words or 0)) for grams in text_ngrams(rows, order)]
        return pa.table({"key": texts["key"], "n_words": pa.array([n for n, _ in found], pa.int64()), "score": pa.array([s for _, s in found], pa.float64())})

    kind = df.schema[key].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, f"key {kind}, n_words bigint, score double")
    return scored.withColumnRenamed("key", key)


def fluency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document is predicted by runs of up to three words in all the others."""
    return score_texts(read_table(spark, data_dir, "documents"))
