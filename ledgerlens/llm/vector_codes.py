"""Compress embeddings into a few bytes each by product quantisation.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of that part's codebook. All arithmetic is on integers, so the
result does not depend on how the rows are partitioned.

The nearest entry is found with bitmasks. For each dimension the entries'
coordinates are sorted, and every position in that order carries a mask of the
entries before it. A radius around the searched part selects a range in each
dimension; the masks at its two ends give the entries inside, and the AND over
all dimensions gives the candidates, packed in 64-bit words. The initial radius
is the distance to one entry nearby, so the nearest entry is always among the
candidates, and only these are measured.

Codebooks are refined in rounds: each round reads the table once, and its tasks
send one sum per codebook component and no vectors.

Defined results: vectors that are null, empty or hold null or non-finite
components are left out; ties go to the lower entry; entries that no part uses
stay; an empty table gives an empty result. Vectors of differing lengths, of a
length that the parts don't divide, or with components of 65,536 or more raise
an error, as they have no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import is_usable, matrix, vector_length
from ledgerlens.session import materialize, ship_library

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Squared distances of parts with up to 256 components stay within 64 bits.
LARGEST = 1 << 26
BLOCK = 1024


class EntryMasks:
    """One part's codebook, prepared for the search of nearest entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        n, dims = entries.shape
        bits = np.zeros((n + 1, dims, -(-n // 64) * 64), np.uint8)
        for place in range(n):
            bits[place + 1] = bits[place]
            bits[place + 1, np.arange(dims), order[place]] = 1
        self.before = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.by_widest = order[:, self.widest]

    def _radius(self, parts: np.ndarray) -> np.ndarray:
        """Distance to the entry beside each part in the widest dimension."""
        at = np.searchsorted(self.sorted[:, self.widest], parts[:, self.widest])
        beside = self.entries[self.by_widest[np.minimum(at, len(self.entries) - 1)]]
        squared = ((parts - beside) ** 2).sum(axis=1)
        return np.ceil(np.sqrt(squared.astype(np.float64))).astype(np.int64) + 1

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """Entries within the radius in every dimension, as a mask per part."""
        radius, masks = self._radius(parts), None
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            inside = self.before[high, d] ^ self.before[low, d]
            masks = inside if masks is None else masks & inside
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of the nearest entry to each part."""
        found = [self._nearest(parts[at:at + BLOCK]) for at in range(0, len(parts), BLOCK)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = np.unpackbits(self.candidates(parts).view(np.uint8), axis=1, bitorder="little")
        row, entry = np.nonzero(bits)
        apart = parts[row] - self.entries[entry]
        squared = np.einsum("ij,ij->i", apart, apart)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(squared, starts)
        hits = np.flatnonzero(squared == least[row])
        first = hits[np.searchsorted(row[hits], np.arange(len(parts)))]
        return entry[first], least


def _quantised(vectors: DataFrame, id_col: str, vector_col: str, carry: dict[str, str]) -> DataFrame:
    """Usable vectors in whole steps of 1 / SCALE."""
    def step(x):
        value = F.floor(x.cast("double") * SCALE)
        return F.when(F.abs(x) < LARGEST // SCALE, value).otherwise(
            F.raise_error(F.lit("vector components are too large to quantise")).cast("long"))

    rows = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"),
                          *[F.col(f"`{c}`").alias(name) for c, name in carry.items()])
    return rows.filter(is_usable(F.col("vector"))).withColumn("vector", F.transform("vector", step))


def _parts(rows: np.ndarray, books: list[EntryMasks]) -> Iterator[tuple[int, EntryMasks, np.ndarray]]:
    width = rows.shape[1] // len(books)
    for p, book in enumerate(books):
        yield p, book, np.ascontiguousarray(rows[:, p * width:(p + 1) * width])


def refine(vectors: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """One round: assign every part, then move each entry to the floored mean of
    its parts. ``books`` has the axes part, entry and position within the part."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in books]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for p, book, rows in _parts(matrix(batch.column("vector"), length), masks):
                entry, _ = book.nearest(rows)
                np.add.at(total[p], entry, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    found = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy(
            "place").agg(F.sum("total")).collect():
        found[place] = total
    found = found.reshape(parts, entries, width + 1)
    count = found[:, :, -1:]
    return np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), books)


def train_codebooks(vectors: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks that start with the vectors of the smallest ids."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, length // parts)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    for _ in range(rounds):
        books = refine(vectors, books, length)
    return books


def encode(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """``vectors`` with ``code``, two hex digits per part, and ``error``, the
    squared distance to what the code stands for, in place of the vector."""
    kept = [c for c in vectors.columns if c != "vector"]
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in books]
        for batch in batches:
            if not len(batch):
                continue
            found = [book.nearest(rows) for _, book, rows in _parts(matrix(batch.column("vector"), length), masks)]
            code = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            error = sum(squared for _, squared in found)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array([row.tobytes().hex() for row in code]), pa.array(error)],
                [*kept, "code", "error"])

    return vectors.mapInArrow(codes, f"{schema}, code string, error long")


def compress_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
                     label: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) per usable vector.

    label_error sums the error over the rows of one label, null labels together.
    The digest is that of all codebook components as text, so that codes can be
    matched with the codebooks they need."""
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    ship_library(vectors.sparkSession)
    rows = materialize(_quantised(vectors, vector_id, vector, {label: "label"}), "quantised")
    length = vector_length(rows, "vector")
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")
    if not length:
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    books = train_codebooks(rows, length, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(encode(rows, books, length), "codes")
    # Both tables are written, so a frequent label is split when they are joined.
    by_label = materialize(coded.groupBy(F.col("label").alias("of_label")).agg(
        F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
