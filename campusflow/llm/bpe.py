"""Byte-level BPE: encode texts to token ids and decode them, by a given vocabulary.

Merges inside a pre-token are ordered by a queue of rank buckets under a hierarchical
bitmap.  Finding the next merge takes a few find-first-set steps whatever the length, so
even a pre-token of a million letters costs little more than its length.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import with_text_column
from campusflow.sources.tables import read_table

# How the vocabulary expects texts to be cut before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same cuts for texts of ASCII and Latin letters only, written for the faster ``re``.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]++| ?[0-9]++| ?[^\t-\r {LATIN}0-9]++|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
NOT_LATIN = rf"[^\x00-\x7f{LATIN}]"

# Pre-tokens remembered per worker, the longest one worth remembering, the characters of
# text cut at a time, and the pre-tokens merged at a time.
CACHED = 500_000
CACHED_CHARS = 48
BLOCK_CHARS = 1 << 18
MERGED = 5000


class RankQueue:
    """Positions waiting to be merged, in one bucket per merge rank.

    A bitmap tells which buckets hold positions.  It has three levels, each bit of a
    higher level standing for 64 of the level below, so the lowest rank is found with
    three find-first-set steps.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.leaves = [0] * (ranks // 64 + 1)
        self.groups = [0] * (ranks // 4096 + 1)
        self.top = 0

    def push(self, rank: int, positions: list[int]) -> None:
        if rank in self.buckets:
            self.buckets[rank] += positions
        else:
            self.buckets[rank] = positions
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.groups[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        group = (self.top & -self.top).bit_length() - 1
        leaf = group << 6 | (self.groups[group] & -self.groups[group]).bit_length() - 1
        rank = leaf << 6 | (self.leaves[leaf] & -self.leaves[leaf]).bit_length() - 1
        self.leaves[leaf] &= self.leaves[leaf] - 1
        if not self.leaves[leaf]:
            self.groups[group] &= self.groups[group] - 1
            if not self.groups[group]:
                self.top &= self.top - 1
        return rank, sorted(self.buckets.pop(rank))


class Tokenizer:
    """Encodes texts to ids, and back, by the merge ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.lengths = np.array([len(token) for token in ordered])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.cache: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each pre-token, as unsigned 32-bit integers.

        All pre-tokens lie in one linked list of parts, with a gap between them whose
        ``after`` is 0.  The pair of neighbours with the lowest rank is merged first,
        the leftmost first among equals; entries for pairs that are gone are skipped.
        """
        if not pieces:
            return []
        text = b"\0" + b"\0".join(pieces) + b"\0"
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        gaps = np.concatenate([[0], ends])
        codes = np.frombuffer(text, dtype=np.uint8).astype(np.int64)
        first = np.append(self.pairs[codes[:-1] << 8 | codes[1:]], -1)
        first[gaps] = first[ends - 1] = -1
        links = np.arange(1, len(text) + 1)
        links[gaps] = 0
        after, waiting, before = links.tolist(), first.tolist(), list(range(-1, len(text) - 1))
        queue, rank_of = RankQueue(len(self.lengths)), self.ranks.get
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for positions in np.split(order, cuts) if len(order) else []:
            queue.push(int(first[positions[0]]), positions.tolist())
        while queue.top:
            rank, positions = queue.pop()
            for k, i in enumerate(positions):
                if waiting[i] != rank:
                    continue
                right = after[i]
                end = after[i] = after[right]
                before[end] = i
                waiting[right] = -1
                left = before[i]
                joined = rank_of(text[left:end], -1) if after[left] else -1
                following = rank_of(text[i : after[end]], -1)
                waiting[left], waiting[i] = joined, following
                if joined >= 0:
                    queue.push(joined, [left])
                if following >= 0:
                    queue.push(following, [i])
                if 0 <= joined < rank or 0 <= following < rank:
                    queue.push(rank, positions[k + 1 :])
                    break
        found = []
        for i in gaps[:-1].tolist():
            ids, i = array("I"), i + 1
            while after[i]:
                ids.append(self.ranks[text[i : after[i]]])
                i = after[i]
            found.append(ids.tobytes())
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit little-endian integers."""
        encoded, first = [], 0
        while first < len(texts):
            cut, chars = [], 0
            while first < len(texts) and (not cut or chars + len(texts[first]) <= BLOCK_CHARS):
                text = texts[first]
                cut.append((_split if _not_latin(text) else _latin_split)(text))
                chars += len(text)
                first += 1
            known = self.cache
            new = list({piece for pieces in cut for piece in pieces if piece not in known})
            if len(known) + len(new) > CACHED:
                new = list({piece for pieces in cut for piece in pieces})
                known = self.cache = {}
            for start in range(0, len(new), MERGED):
                part = new[start : start + MERGED]
                raw = [piece.encode() for piece in part]
                # A pre-token that is a token is never merged; some tokens cannot be reached by merges.
                whole = [self.ranks.get(piece) for piece in raw]
                merged = iter(self.merge([piece for piece, rank in zip(raw, whole) if rank is None]))
                ids = (next(merged) if rank is None else array("I", [rank]).tobytes() for rank in whole)
                known.update(zip(part, ids))
            encoded += [b"".join([known[piece] for piece in pieces]) for pieces in cut]
            for piece in new:
                if len(piece) > CACHED_CHARS:
                    del known[piece]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        numbers = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.letters[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


_split = regex.compile(SPLIT).findall
_latin_split = re.compile(LATIN_SPLIT).findall
_not_latin = re.compile(NOT_LATIN).search


@functools.lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """The tokenizer of a rank file: one line per token, its bytes in base64 and its rank."""
    lines = (line.split() for line in vocabulary.splitlines() if line)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, vocabulary: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``df`` with each text's ids in ``into``, as binary of unsigned 32-bit little-endian integers.

    Special tokens are treated as ordinary text.  Null and empty texts have no ids; a
    column already called ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    encode = lambda texts: pa.array(tokenizer(shared.value).encode(texts), pa.binary())
    return with_text_column(df, into, encode, "binary", text)


def decode_ids(df: DataFrame, vocabulary: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids in ``ids`` stand for in ``into``; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode = lambda rows: pa.array([tokenizer(shared.value).decode(r or b"") for r in rows], pa.binary())
    return with_text_column(df, into, decode, "binary", ids)


def token_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``vocabulary_path`` defaults to the multilingual rank file in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = read_vocabulary(path)
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    counted = encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(counted, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
