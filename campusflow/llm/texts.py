"""Helpers shared by the text operators: columns computed from whole texts, and word hashes.

Words are runs of characters other than the ASCII white space ``\\t \\n \\v \\f \\r`` and
space, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import fresh_dir

# Bytes of text hashed at a time; the working arrays take about 40 times as much.
BLOCK_BYTES = 1 << 18
# Bytes of text handed to Python, and turned into Python strings, at a time.
SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Size of the bitmap that stands for a set of wanted rows: 4 MB.
SIEVE_BITS = 1 << 25

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def bound_batches(df: DataFrame) -> None:
    """Let the session of ``df`` cut Arrow batches by bytes, unless it has a limit of its own.

    By default only rows are counted, and ten thousand long texts make a batch of gigabytes.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(SLICE_BYTES))


def with_text_column(
    df: DataFrame, name: str, compute: Callable[[list], pa.Array], kind: str, text: str = "text"
) -> DataFrame:
    """``df`` with column ``name`` of type ``kind``, computed by ``compute`` from lists of texts.

    Texts arrive as ``str`` with null as ''.  A column already called ``name`` is replaced.
    Only the text travels to Python; all other columns stay in the JVM.  Each call of
    ``compute`` gets about ``SLICE_BYTES`` of text, so memory does not follow the batch size.
    """

    @F.arrow_udf(kind)
    def column(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        edges = [0, *cuts.tolist(), len(texts)]
        pa.default_memory_pool().release_unused()  # what earlier batches took
        slices = (texts.slice(a, b - a).to_pylist() for a, b in zip(edges[:-1], edges[1:]))
        return pa.concat_arrays([compute([t or "" for t in part]) for part in slices])

    bound_batches(df)
    return df.withColumn(name, column(F.col(text)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column already."""
    while name in df.columns:
        name = "_" + name
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    The work is not repeated by later uses, and a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_groups(df: DataFrame, group: str, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows of each of the few values of ``group``, or all where there are fewer.

    A hash of ``keys`` decides, so each row is judged on its own and no group is gathered.
    """
    draw = F.pmod(F.xxhash64(*keys), F.lit(1 << 30))
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    chosen = F.lit(False)
    for value, count in counts:
        chosen |= (F.col(group) == value) & (draw < int((1 << 30) * min(1.0, size / count)))
    return df.where(chosen).limit(2 * size * max(1, len(counts)))


def bitmap(slots: DataFrame, size: int = SIEVE_BITS) -> np.ndarray:
    """``size`` bits as bytes, lowest bit first, with those set that the one column of ``slots`` numbers from 0."""
    slot = F.col(slots.columns[0]) + 1
    pages = slots.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for page, content in pages.collect():
        bits[(page - 1) * len(content) : page * len(content)] = np.frombuffer(content, dtype=np.uint8)
    return bits


def sieve(df: DataFrame, column: Column, wanted: DataFrame) -> DataFrame:
    """``df`` without most rows whose 64-bit ``column`` is not among the hashes in ``wanted``.

    ``wanted`` has one column.  Its hashes travel as a bitmap of ``SIEVE_BITS`` bits whatever
    their number, so some other rows pass too.  Use before a join, to shuffle less.
    """
    bits = bitmap(wanted.select(F.pmod(F.col(wanted.columns[0]), F.lit(SIEVE_BITS)).alias("slot")))
    shared = df.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def listed(hashes: pa.Array) -> pa.Array:
        slots = hashes.to_numpy(zero_copy_only=False) % SIEVE_BITS
        return pa.array((shared.value[slots >> 3] >> (slots & 7) & 1).astype(bool))

    return df.where(listed(column))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        ones = np.ones(max(size, BLOCK_BYTES) + 1, dtype=np.uint64)
        for value, keep in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
            steps = ones.copy()
            steps[1:] = np.uint64(value)
            globals()[keep] = np.cumprod(steps, dtype=np.uint64)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start byte and end byte of every word of ``text``."""
    codes = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[last - 1] - origin)
        _grow_powers(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((codes[origin : origin + size].astype(np.uint64) + np.uint64(1)) * _powers[:size], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[b] - sums[a]) * _inverses[a]
        first = last
    return mix(hashes), starts, ends


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Group whole texts into blocks of about ``BLOCK_BYTES``.

    Yields the first and last (exclusive) text, the texts joined by newlines, and the
    byte at which each text starts.  A longer text forms a block of its own.
    """
    first = 0
    while first < len(texts):
        last, size, offsets = first, 0, []
        while last < len(texts) and (last == first or size + len(texts[last]) <= BLOCK_BYTES):
            offsets.append(size)
            size += len(texts[last]) + 1
            last += 1
        yield first, last, b"\n".join(texts[first:last]), np.array(offsets, dtype=np.int64)
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words; empty when there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[i : i + count]
    return mix(total)
