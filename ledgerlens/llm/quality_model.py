"""Quality classifier: an additive model with pairwise interactions.

Every feature has a lookup table of scores over its bins, and so have the pairs
of features that improve the model most. The tables are learnt by cyclic
boosting: in turn, each feature gets a small tree fitted to what the model still
has wrong, and its steps are added to the table. Scoring is one lookup per table
and a sum, done for whole batches at once.

Defined results: null texts are scored as empty ones; labels that are null are
not learnt from; without labels of both kinds every score is their mean, or 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import RATES, measure_texts
from ledgerlens.session import materialize, ship_library

FEATURES = [*RATES, "n_words", "word_length"]
MAX_ROWS = 50_000  # labelled rows to learn from


@dataclass
class AdditiveModel:
    bins: int = 32
    pair_bins: int = 8
    rounds: int = 150
    pairs: int = 5
    rate: float = 0.1
    ridge: float = 5.0
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        mean = y.mean() if len(y) else 0.5
        if not len(y) or not 0 < mean < 1:
            self.base = float(np.log((mean + 0.01) / (1.01 - mean)))
            return self
        self.base = float(np.log(mean / (1 - mean)))
        self.edges = [_edges(c, self.bins) for c in x.T]
        self.pair_edges = [_edges(c, self.pair_bins) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        at = [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)]
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                step = self.rate * self._line_tree(*self._sums(score, y, at[f], len(table)))
                table += step
                score += step[at[f]]
        coarse = [np.searchsorted(e, c, "right") for e, c in zip(self.pair_edges, x.T)]
        size = self.pair_bins
        cells = {p: coarse[p[0]] * size + coarse[p[1]] for p in combinations(range(x.shape[1]), 2)}

        def tree(p: tuple[int, int]) -> tuple[float, np.ndarray]:
            g, h = self._sums(score, y, cells[p], size * size)
            return self._corner_tree(g.reshape(size, size), h.reshape(size, size))

        best = sorted(cells, key=lambda p: -tree(p)[0])[:self.pairs]
        self.pair_tables = {p: np.zeros((size, size)) for p in best}
        for _ in range(self.rounds // 3):
            for p, table in self.pair_tables.items():
                step = self.rate * tree(p)[1]
                table += step
                score += step.ravel()[cells[p]]
        return self

    @staticmethod
    def _sums(score, y, cell, n) -> tuple[np.ndarray, np.ndarray]:
        """Per bin, the sums of what is missing to the label and of its weight."""
        p = 1 / (1 + np.exp(-score))
        return np.bincount(cell, y - p, n), np.bincount(cell, p * (1 - p), n)

    def _gain(self, g, h):
        return g * g / (h + self.ridge)

    def _line_tree(self, g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
        """Steps of a tree of up to four leaves over ordered bins."""
        leaf = np.full(len(g), g.sum() / (h.sum() + self.ridge))
        if depth and len(g) > 1:
            left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
            gains = self._gain(left_g, left_h) + self._gain(g.sum() - left_g, h.sum() - left_h)
            cut = int(gains.argmax()) + 1
            if gains[cut - 1] > self._gain(g.sum(), h.sum()) + 1e-9:
                return np.concatenate([self._line_tree(g[:cut], h[:cut], depth - 1),
                                       self._line_tree(g[cut:], h[cut:], depth - 1)])
        return leaf

    def _corner_tree(self, g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        """Gain and steps of the best cross of one cut per axis, four leaves."""
        def corners(a):
            c = a.cumsum(0).cumsum(1)
            top, left, rest = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
            return np.stack([top, left - top, rest - top, c[-1, -1] - left - rest + top])

        cg, ch = corners(g), corners(h)
        gains = self._gain(cg, ch).sum(0)
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        leaves = cg[:, i, j] / (ch[:, i, j] + self.ridge)
        low, side = np.arange(len(g)) <= i, np.arange(len(g)) <= j
        steps = np.where(low[:, None], np.where(side, leaves[0], leaves[1]),
                         np.where(side, leaves[2], leaves[3]))
        return float(gains[i, j] - self._gain(g.sum(), h.sum())), steps

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for e, table, c in zip(self.edges, self.tables, x.T):
            score += table[np.searchsorted(e, c, "right")]
        for (a, b), table in self.pair_tables.items():
            score += table[np.searchsorted(self.pair_edges[a], x[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-score))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between at most ``bins`` bins of about equally many distinct values."""
    distinct = np.unique(values)
    return np.unique(np.quantile(distinct, np.linspace(0, 1, bins + 1)[1:-1]))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fixed fold that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                  text: str = "text", threshold: float = 0.3, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted.

    The features of all texts are computed once and written. The model is
    learnt from at most ``max_rows`` labelled rows outside the held-out fold,
    those with the lowest hash of their id, and scores every row."""
    ship_library(docs.sparkSession)
    measured = measure_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                             carry=["doc_id"])
    rows = materialize(measured.select(
        "row.doc_id", *RATES, F.col("m_n_words").cast("double").alias("n_words"),
        F.coalesce(F.try_divide("m_word_chars", "m_n_words"), F.lit(0.0)).alias("word_length")),
        "text-features")
    marks = labels.select(F.col(doc_id).alias("label_id"), F.col(label).cast("double").alias("label")).filter(
        F.col("label").isNotNull() & ~held_out(F.col("label_id")))
    labelled = rows.join(marks, F.col("doc_id") == F.col("label_id")).withColumn("hash", F.xxhash64("doc_id"))
    # A bound on the hash leaves little more than the sample to be sorted.
    share = min(1.0, (1.1 * max_rows + 1000) / max(1, labelled.count()))
    bound = min(int((share - 0.5) * 2 ** 64), 2 ** 63 - 1)
    sample = labelled.filter(F.col("hash") <= bound).orderBy("hash", "doc_id").limit(max_rows).select(
        "label", *FEATURES).toPandas()
    model = AdditiveModel().fit(sample[FEATURES].to_numpy(float), sample["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.column_stack(columns).astype(float)))

    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score(*FEATURES).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
