"""Judge texts by how much of them is repetition.

Rolling hashes of several n-gram lengths find every run of words that occurs again in
the same text.  The characters that such runs and repeated lines cover decide, together
with the number of symbols per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import blocks, windows, with_text_column, word_hashes
from campusflow.sources.tables import read_table

# Largest share of a text's characters that repeated runs of so many words may cover.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of lines, and of characters, that repeat an earlier line.
LINE_LIMIT, LINE_CHAR_LIMIT = 0.30, 0.20
# Most symbols per word; tables of marks and decorated words have more.
SYMBOL_LIMIT = 0.1
BASE_RUN = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
KIND = "struct<{},run_chars:array<bigint>>".format(",".join(f"{name}:bigint" for name in COUNTS))


def _repeated_lines(text: bytes) -> tuple[int, int, int]:
    """Lines with a word, how many of them equal an earlier line, and the characters in those."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    seen: set[bytes] = set()
    again = 0, 0
    if len(set(lines)) < len(lines):
        copies = [line for line in lines if line in seen or seen.add(line)]
        again = len(copies), sum(len(b"".join(line.split()).decode()) for line in copies)
    return len(lines), *again


def covered(hashes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its text (``owner``) holds twice or more."""
    marks = np.zeros(len(hashes) + 1, dtype=np.int32)
    keys = windows(hashes, size)
    whole = np.flatnonzero(owner[: len(keys)] == owner[size - 1 :][: len(keys)])
    keys = keys[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    first = whole[repeated]
    np.add.at(marks, first, 1)
    np.add.at(marks, first + size, -1)
    return np.cumsum(marks[:-1]) > 0


def measure(texts: list[str]) -> pa.Array:
    """Counts of repetition for each text, as a struct array."""
    raw = [t.encode() for t in texts]
    columns = {name: np.zeros(len(raw), dtype=np.int64) for name in COUNTS}
    runs = np.zeros((len(raw), len(RUN_LIMITS)), dtype=np.int64)
    for first, last, joined, offsets in blocks(raw):
        codes = np.frombuffer(joined, dtype=np.uint8)
        hashes, starts, ends = word_hashes(joined)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        points = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
        chars = points[ends] - points[starts]
        per_text = lambda owners, weights=None: np.bincount(owners, weights, last - first).astype(np.int64)
        columns["n_words"][first:last] = per_text(owner)
        columns["word_chars"][first:last] = per_text(owner, chars)
        symbols = np.flatnonzero(_SYMBOL[codes])
        columns["n_symbols"][first:last] = per_text(np.searchsorted(offsets, symbols, side="right") - 1)
        for k, size in enumerate(RUN_LIMITS):
            inside = covered(hashes, owner, size)
            runs[first:last, k] = per_text(owner[inside], chars[inside])
            if size == BASE_RUN:
                columns["n_repeat_words"][first:last] = per_text(owner[inside])
    lines = np.array([_repeated_lines(t) for t in raw], dtype=np.int64).reshape(-1, 3)
    columns["n_lines"], columns["n_dup_lines"], columns["dup_line_chars"] = lines.T
    fields = [pa.array(columns[name]) for name in COUNTS] + [pa.array(list(runs), pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(fields, [*COUNTS, "run_chars"])


def measure_repetition(df: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``df`` with counts of words, symbols and repetition of each text in the struct ``into``.

    ``run_chars`` holds, for each length in ``RUN_LIMITS``, the characters inside repeated
    runs of that many words.  Null and empty texts have zeros everywhere.
    """
    return with_text_column(df, into, measure, KIND, text)


def within_limits(found: F.Column) -> F.Column:
    """Whether the counts of :func:`measure_repetition` stay within every limit."""
    fine = (found["n_dup_lines"] <= LINE_LIMIT * found["n_lines"]) & (
        found["dup_line_chars"] <= LINE_CHAR_LIMIT * found["word_chars"]
    )
    fine &= found["n_symbols"] <= SYMBOL_LIMIT * found["n_words"]
    for k, limit in enumerate(RUN_LIMITS.values()):
        fine &= found["run_chars"][k] <= limit * found["word_chars"]
    return fine


def quality_report(spark: SparkSession, data_dir: str, min_words: int = 20) -> DataFrame:
    """Repetition counts of every document and whether it is kept.

    ``base_failed`` marks texts under ``min_words`` words, or with over 30 % of their words
    in repeated runs of eight.  Others are kept if repetition and symbols are within the limits.
    """
    measured = measure_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("repetition")
    failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "doc_id",
        *[found[name].alias(name) for name in counts],
        failed.alias("base_failed"),
        (~failed & within_limits(found)).alias("kept"),
    )
