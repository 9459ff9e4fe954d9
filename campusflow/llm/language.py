"""Tell the language of texts with one Bloom filter per language, stored bit-sliced.

Each slot of the filter table is a bitmask with one bit per language.  Looking up an
n-gram combines a few slots with AND and so returns all languages that contain it at
once.  Per language the hits are counted, corrected for the filter's false positives,
and the language with the highest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import BLOCK_BYTES, sample_groups, with_text_column
from campusflow.sources.tables import read_table

# Labelled texts per language from which the filters are built.
TEXTS_PER_LANGUAGE = 1000
# An n-gram belongs to a language if at least this share of the language's n-grams are
# it, and if no other language uses it this many times as often.
LEAST_SHARE, MOST_RATIO = 5e-6, 6.0
SLOT_BITS = 18
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def ngrams(text: str) -> np.ndarray:
    """All runs of four bytes of the lower-cased text, each packed into 32 bits."""
    codes = np.frombuffer(b" " + text.lower().encode() + b"   ", dtype=np.uint8).astype(np.uint32)
    return codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * factor) >> np.uint32(32 - SLOT_BITS) for factor in _HASHES]


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # one row for every 64 languages
    false_rates: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The language of ``text`` and the share of its n-grams that the language contains."""
        if not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, hits = 0, np.zeros(len(self.languages))
        for start in range(0, len(text), BLOCK_BYTES):
            grams = ngrams(text[start : start + BLOCK_BYTES])
            slots = _slots(grams)
            found = [row[slots[0]] & row[slots[1]] & row[slots[2]] for row in self.masks]
            total += len(grams)
            hits += [np.count_nonzero(found[i // 64] & self.masks.dtype.type(1 << i % 64)) for i in range(len(self.languages))]
        share = np.clip((hits / total - self.false_rates) / (1 - self.false_rates), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def build_filters(texts: dict[str, list[str]]) -> LanguageFilters:
    """Filters from labelled texts by language."""
    languages = sorted(texts)
    known, shares = [], []
    for language in languages:
        grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts[language]]), return_counts=True)
        known.append(grams)
        shares.append(counts / counts.sum())
    every = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint32)
    table = np.zeros((len(languages), len(every)))
    for row, grams, share in zip(table, known, shares):
        row[np.searchsorted(every, grams)] = share
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    masks = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), dtype=kind)
    rates = np.zeros(len(languages))
    for i, row in enumerate(table):
        own = every[(row >= LEAST_SHARE) & (row * MOST_RATIO >= table.max(axis=0))]
        for slots in _slots(own):
            masks[i // 64, slots] |= kind(1 << i % 64)
        rates[i] = np.count_nonzero(masks[i // 64] & kind(1 << i % 64)) / masks.shape[1]
    return LanguageFilters(languages, masks, rates ** len(_HASHES))


def learn_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageFilters:
    """Build filters from about ``texts_per_language`` rows of each language, chosen by hash of ``key``."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    picked = sample_groups(rows, language, texts_per_language, key, text)
    texts: dict[str, list[str]] = {}
    for row in picked.select(language, text).toLocalIterator():
        texts.setdefault(row[0], []).append(row[1])
    return build_filters(texts)


def identify_languages(df: DataFrame, filters: LanguageFilters, text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with the struct ``into``: the language (``lang``) of each text and its ``score``, 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    def predict(texts: list[str]) -> pa.Array:
        found = [filters.predict(t) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return with_text_column(df, into, predict, "struct<lang:string,score:double>", text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told from its text by filters learned on three quarters of the rows."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    filters = learn_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), filters)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
