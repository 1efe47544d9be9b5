"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each with its own
centroids. A pair of centroids, one per half, names a cell of the index, so few
centroids make many cells. A query visits the cells in order of summed distance,
taken from a heap over the two sorted lists of centroids, until the cells it has
seen hold enough vectors. These are ranked again by their exact cosine.

How many vectors are enough is measured, not guessed: a bounded sample of queries
is compared with every vector, and the depth is set so that the cells up to it
hold the wanted share of the true neighbours.

Nothing grows without bound in one task: a large cell is dealt into chunks that
queries search separately, queries stream past the vectors of a chunk, and of
equal vectors within a batch the index keeps only as many as can be neighbours.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components take no part; ties go to the smaller id; rows that share a query's id
are the query's own; a repeated query is asked once; with fewer vectors than asked
for, all are returned; an empty table gives an empty result. Vectors of differing
lengths raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import is_usable, matrix, vector_length
from ledgerlens.session import materialize, ship_library

NEIGHBOURS = 5
RECALL = 0.99
# Rows that the centroids are fitted on and queries that the depth is set by.
TRAINING_ROWS, TRIAL_QUERIES = 20_000, 256
# Centroids per half: 8 and more, as a cell should hold about CELL_ROWS vectors.
CELL_ROWS, MOST_CENTROIDS = 4096, 512
CHUNK_ROWS = 1024
# Rounding differences of matrix products stay well below this.
ROUNDING = 1e-9


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that
    squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centroids(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means over the distinct rows, started from rows spread over them."""
    rows = np.unique(rows, axis=0)
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))[:, None]
        np.add.at(sums, nearest, rows)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(axis=1)


class CellIndex:
    """The centroids of both halves and how many vectors each cell holds."""

    def __init__(self, sample: np.ndarray, k: int):
        middle = (sample.shape[1] + 1) // 2
        self.halves = [slice(0, middle), slice(middle, sample.shape[1])]
        self.centres = [fit_centroids(sample[:, half], k) for half in self.halves]
        self.sizes = np.zeros([len(c) for c in self.centres], np.int64)

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(rows[:, half], centres) for half, centres in zip(self.halves, self.centres)]

    def cell_of(self, rows: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self.distances(rows))
        return first * len(self.centres[1]) + second

    def nearest_cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells in order of summed distance, given the distances of one query to
        the centroids of each half."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
        while heap:
            _, i, j = heappop(heap)
            yield int(a[i] * len(b) + b[j])
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < len(b) and (x, y) not in seen:
                    seen.add((x, y))
                    heappush(heap, (first[a[x]] + second[b[y]], x, y))

    def visits(self, rows: np.ndarray, depth: int) -> Iterator[list[int]]:
        """Per query, the cells to search: the nearest ones that together hold
        at least ``depth`` vectors, without empty ones."""
        sizes = self.sizes.ravel()
        for first, second in zip(*self.distances(rows)):
            cells, held = [], 0
            for cell in self.nearest_cells(first, second):
                if sizes[cell]:
                    cells.append(cell)
                    held += sizes[cell]
                if held >= depth:
                    break
            yield cells

    def depth_of(self, rows: np.ndarray, neighbours: list[list[int]]) -> np.ndarray:
        """For each query and the cells of its true neighbours: how many vectors
        have been seen once the neighbour's cell is searched."""
        sizes, depths = self.sizes.ravel(), []
        for first, second, wanted in zip(*self.distances(rows), neighbours):
            seen = np.zeros(len(sizes), np.int64)
            order = list(self.nearest_cells(first, second))
            seen[order] = np.cumsum(sizes[order])
            depths += list(seen[wanted])
        return np.array(depths)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, cosine) of the k nearest of ``vectors`` to each query, by
    position. A matrix product finds who may be among them; their cosines are then
    computed alike for every pair, so equal vectors get equal ones."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        bound = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        rough[rough < bound[:, None] - ROUNDING] = -np.inf
    query, row = np.nonzero(rough > -np.inf)
    cosine = (queries[query] * vectors[row]).sum(axis=1)
    order = np.lexsort([ids[row], -cosine, query])
    query, row, cosine = query[order], row[order], cosine[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], cosine[place < k]


def _first_of_equals(ids: np.ndarray, rows: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` smallest ids of every distinct vector."""
    _, group = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort([ids, group.ravel()])
    group = group.ravel()[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < keep]


def _best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _true_neighbours(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> list[list[int]]:
    """The cells that hold the true neighbours of a few queries, found by
    comparing them with every vector of the index."""
    length = queries.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix(batch.column("vector"), length).astype(np.float64))
            query, row, cosine = best_matches(ids, queries, batch.column("vec_id").to_numpy(), rows, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), batch.column("vec_id").take(pa.array(row)), pa.array(cosine),
                 batch.column("cell").take(pa.array(row))], ["query_id", "vec_id", "score", "cell"])

    best = _best_of(index.mapInArrow(scan, "query_id long, vec_id long, score double, cell int"), k)
    cells = [[] for _ in ids]
    for query, cell in best.select("query_id", "cell").collect():
        cells[query].append(cell)
    return cells


def _sample(rows: DataFrame, n: int, total: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``n`` rows (ids, unit vectors), chosen by a hash of their ids."""
    share = F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 32)) < int((1 << 32) * min(1.0, n / total))
    found = rows.filter(share).select("vec_id", "vector").orderBy("vec_id").limit(2 * n).toArrow()
    if not len(found):
        return _sample(rows, 2 * n, total, salt)
    vectors = found.column("vector").combine_chunks()
    return found.column("vec_id").to_numpy(), unit(matrix(vectors, len(vectors[0])).astype(np.float64))


def _search(keyed: DataFrame, length: int, k: int) -> DataFrame:
    """Compare the queries and vectors that share a cell's chunk. Each chunk's
    vectors come first and are kept; its queries then stream past them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, vectors, matched = None, None, None, True
        for batch in batches:
            if not len(batch):
                continue
            place = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                     for c in ("cell", "chunk", "asks")])
            rows = unit(matrix(batch.column("vector"), length).astype(np.float64))
            names = batch.column("id").to_numpy()
            edges = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1), len(place)]
            for start, end in zip(edges, edges[1:]):
                chunk, asks = tuple(place[start, :2]), place[start, 2]
                if chunk != held:
                    held, ids, vectors = chunk, np.empty(0, np.int64), np.empty((0, length))
                if not asks:
                    ids = np.concatenate([ids, names[start:end]])
                    vectors = np.concatenate([vectors, rows[start:end]])
                elif len(ids):
                    query, row, cosine = best_matches(names[start:end], rows[start:end], ids, vectors, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[start:end][query]), pa.array(ids[row]), pa.array(cosine)],
                        ["query_id", "vec_id", "score"])

    dealt = keyed.repartition("cell", "chunk").sortWithinPartitions("cell", "chunk", "asks")
    return dealt.mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, vector_id: str = "vec_id",
                       vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of ``vectors`` to each row of
    ``queries``, by cosine. About ``recall`` of them are the true ones."""
    ship_library(vectors.sparkSession)

    def rows_of(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{vector_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
        return rows.filter(is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    rows = rows_of(vectors)
    asked = rows_of(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    total, length = rows.count(), vector_length(rows, "vector")
    if not total:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).limit(0)
    k_centres = int(np.clip((total / CELL_ROWS) ** 0.5, 8, MOST_CENTROIDS))
    cells = CellIndex(_sample(rows, TRAINING_ROWS, total, 0)[1], k_centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = unit(matrix(batch.column("vector"), length).astype(np.float64))
            kept = _first_of_equals(batch.column("vec_id").to_numpy(), found, k + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(kept)).columns, pa.array(cells.cell_of(found[kept]).astype(np.int32))],
                ["vec_id", "vector", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = materialize(rows.mapInArrow(place, f"vec_id long, vector {kind}, cell int"), "vector-index")
    for cell, n in index.groupBy("cell").count().collect():
        cells.sizes.flat[cell] = n
    trial_ids, trials = _sample(rows, TRIAL_QUERIES, total, 1)
    depths = cells.depth_of(trials, _true_neighbours(index, trial_ids, trials, k))
    depth = max(k + 1, int(np.quantile(depths, recall, method="higher")) if len(depths) else 0)
    chunks = -(-cells.sizes.ravel() // CHUNK_ROWS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = unit(matrix(batch.column("vector"), length).astype(np.float64))
            visits = [[(q, c, part) for c in seen for part in range(chunks[c])]
                      for q, seen in enumerate(cells.visits(found, depth))]
            for several in range(0, len(visits), 64):
                steps = np.array([s for v in visits[several:several + 64] for s in v], np.int32).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(steps[:, 0])).columns, pa.array(steps[:, 1]), pa.array(steps[:, 2])],
                    ["id", "vector", "cell", "chunk"])

    shares = F.element_at(F.lit([int(n) for n in chunks]), F.col("cell") + 1)
    held = index.select(F.col("vec_id").alias("id"), "vector", "cell",
                        F.pmod(F.xxhash64("vec_id"), shares).cast("int").alias("chunk"), F.lit(False).alias("asks"))
    asking = asked.mapInArrow(visit, f"id long, vector {kind}, cell int, chunk int").withColumn("asks", F.lit(True))
    return _best_of(_search(held.union(asking), length, k), k).select("query_id", "rank", "vec_id", "score")
