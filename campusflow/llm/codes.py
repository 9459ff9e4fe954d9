"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by ball k-means.  A part remembers the entry it was assigned to.
Only entries within twice the part's distance from that entry can be nearer, so entries
are visited by their distance from the remembered one, and each part stops at the ring it
lies in.  Parts in the core of an entry's ball, nearer than half way to the next entry,
stop at once; in late rounds these are most.  The radius of a ball, the distance of its
farthest part, limits which entries are its neighbours at all.

Components are whole numbers and all arithmetic is exact, so results depend neither on how
rows are spread over tasks nor on their order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.texts import bound_batches, stored
from campusflow.sources.tables import read_table

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Components beyond this are cut to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 24


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """``vectors`` of equal length as whole numbers: row, part, place in the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return numbers.reshape(len(vectors), parts, -1 if len(numbers) else 0)


class Codebooks:
    """Entries of every part (part, entry, place), and each entry's neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, :, None, :] - entries[:, None, :, :]) ** 2).sum(axis=3)
        self.near = np.argsort(apart, axis=2, kind="stable")
        self.gaps = np.take_along_axis(apart, self.near, axis=2)

    def assign(self, vectors: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, the lower of equally near ones, and its squared distance.

        ``before`` holds any entry for each part; the nearer it is, the less is compared.
        """
        rows, parts = before.shape
        points = vectors.reshape(rows * parts, -1)
        part = np.tile(np.arange(parts), rows)
        home = before.ravel().astype(np.int64)
        own = ((points - self.entries[part, home]) ** 2).sum(axis=1)
        best, distance = home.copy(), own.copy()
        # An entry at distance g from the home entry is at least g - d from a part at distance d.
        radius = np.zeros(self.gaps.shape[:2], dtype=np.int64)
        np.maximum.at(radius, (part, home), own)
        neighbours = (self.gaps <= 4 * radius[:, :, None]).sum(axis=2)
        active = np.arange(rows * parts)
        for ring in range(neighbours.max(initial=0)):
            p, h = part[active], home[active]
            active = active[(neighbours[p, h] > ring) & (self.gaps[p, h, ring] <= 4 * own[active])]
            other = self.near[part[active], home[active], ring]
            found = ((points[active] - self.entries[part[active], other]) ** 2).sum(axis=1)
            nearer = (found < distance[active]) | ((found == distance[active]) & (other < best[active]))
            best[active[nearer]], distance[active[nearer]] = other[nearer], found[nearer]
        return best.reshape(rows, parts).astype(np.uint8), distance.reshape(rows, parts)

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(df: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows of ``df`` whose vector is whole and finite, all vectors brought to one length.

    The length is that of the longest vector, rounded up to a multiple of ``parts``; shorter
    vectors end in zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = df.where(F.col(vector).isNotNull() & finite)
    shortest, longest = whole.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    length = -(-(longest or 1) // parts) * parts
    if shortest == length:
        return whole
    zeros = F.array_repeat(F.lit(0.0), length)
    return whole.withColumn(vector, F.slice(F.concat(F.col(vector).cast("array<double>"), zeros), 1, length))


def first_codebooks(vectors: DataFrame, key: str, vector: str, parts: int, entries: int) -> Codebooks:
    """The parts of the ``entries`` vectors with the smallest keys."""
    rows = vectors.select(key, vector).orderBy(F.asc_nulls_last(key), vector).limit(entries).toArrow()
    return Codebooks(whole_parts(rows[vector].combine_chunks(), parts).transpose(1, 0, 2))


def assign_parts(vectors: DataFrame, books: Codebooks, vector: str) -> DataFrame:
    """``vectors`` with column ``_code``, one byte per part, and ``_error``, the squared distances in all."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts = len(books.entries)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def assign(batch: pa.Array, codes: pa.Array) -> pa.Array:
        before = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, parts)
        found, distance = shared.value.assign(whole_parts(batch, parts), before)
        fields = [pa.array([row.tobytes() for row in found], pa.binary()), pa.array(distance.sum(axis=1))]
        return pa.StructArray.from_arrays(fields, ["code", "error"])

    known = vectors if "_code" in vectors.columns else vectors.withColumn("_code", F.lit(bytes(parts)))
    found = known.withColumn("_found", assign(vector, "_code"))
    return found.withColumns({"_code": F.col("_found.code"), "_error": F.col("_found.error")}).drop("_found")


def moved_codebooks(assigned: DataFrame, books: Codebooks, vector: str) -> Codebooks:
    """Each entry replaced by the mean of the parts assigned to it, rounded down; unused ones stay."""
    parts, entries, width = books.entries.shape

    def add(batches):
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("_code").to_pylist()), np.uint8).reshape(-1, parts)
            vectors = whole_parts(batch.column(vector), parts)
            for part in range(parts):
                np.add.at(sums[part, :, :width], codes[:, part], vectors[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "n"])

    # One row per component of the codebooks, whatever the number of vectors.
    added = assigned.select(vector, "_code").mapInArrow(add, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    sums[added["place"].to_numpy()] = added["n"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, width:] > 0
    return Codebooks(np.where(used, sums[:, :, :width] // np.maximum(sums[:, :, width:], 1), books.entries))


def compress_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks]:
    """``df`` with ``code`` and ``error`` in place of its vectors, and the codebooks to read them with.

    ``code`` has two hex digits per part, ``error`` is the squared distance of the vector
    from its code.  The codebooks start from the vectors with the smallest keys and move
    ``rounds`` times.  Components are multiplied by 256 and rounded down; those beyond
    65,536 are cut to it.

    Rows whose vector is null, or holds null or non-finite components, are left out.  Shorter
    vectors are filled up with zeros.  Repeated rows count each.  With fewer vectors than
    ``entries`` the codebooks have as many entries as there are vectors; an empty table
    gives an empty one.  Columns called code or error are replaced, all others kept.
    """
    bound_batches(df)
    vectors = usable_vectors(df.drop("code", "error"), vector, parts)
    books = first_codebooks(vectors, key, vector, parts, entries)
    if not books.entries.size:
        return vectors.limit(0).drop(vector).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), books
    for _ in range(rounds):
        vectors = stored(assign_parts(vectors, books, vector).drop("_error"), "assigned")
        books = moved_codebooks(vectors, books, vector)
    coded = assign_parts(vectors, books, vector).withColumn("code", F.lower(F.hex("_code")))
    return coded.withColumnRenamed("_error", "error").drop(vector, "_code"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded.select("vec_id", "label", "code", "error"), "codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(labels, coded["label"].eqNullSafe(labels["_label"]), "left")
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
