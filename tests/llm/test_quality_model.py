"""The additive quality model on planted signals and on a made-up corpus."""

import random
import zlib

import numpy as np

from ledgerlens.llm.quality_model import AdditiveModel, score_quality

from .corpus import SCHEMA, sentence


def auc(score, label):
    order = np.argsort(score)
    rank = np.empty(len(score))
    rank[order] = np.arange(1, len(score) + 1)
    n = label.sum()
    return (rank[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


def test_lines_and_pairs_are_learnt():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    p = 1 / (1 + np.exp(-(2 * np.abs(x[:, 0]) - 1.5 + 3 * np.sign(x[:, 1] * x[:, 2]))))
    y = (rng.random(6000) < p).astype(float)
    model = AdditiveModel().fit(x[:4000], y[:4000])
    assert (1, 2) in model.pair_tables
    held = model.predict(x[4000:])
    assert auc(held, y[4000:]) > 0.9 and abs(held.mean() - y[4000:].mean()) < 0.05
    assert auc(AdditiveModel(pairs=0).fit(x[:4000], y[:4000]).predict(x[4000:]), y[4000:]) < 0.75


def test_one_kind_of_label_or_none():
    assert AdditiveModel().fit(np.zeros((5, 2)), np.ones(5)).predict(np.zeros((1, 2)))[0] > 0.9
    assert AdditiveModel().fit(np.zeros((0, 2)), np.zeros(0)).predict(np.zeros((1, 2)))[0] == 0.5


def test_documents_are_scored_on_held_out_rows(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        good = rng.random() < 0.7
        text = sentence(rng, rng.randint(20, 60))
        rows.append((i, text if good else text.replace(" ", " $$$ ").upper(), "en", "a", None))
        labels.append((i, int(good)))
    rows += [(1000, None, None, None, None), (1001, "", None, None, None)]
    marks = spark.createDataFrame(labels + [(1000, None), (9999, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in score_quality(spark.createDataFrame(rows, SCHEMA), marks).collect()}
    assert len(got) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    held = [(got[i]["predicted"], q) for i, q in labels if got[i]["held_out"]]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
