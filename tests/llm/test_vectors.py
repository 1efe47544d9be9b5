import hashlib

import numpy as np
import pytest

from ledgerlens.llm.vector_codes import EntryMasks, compress_vectors
from ledgerlens.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def rows(rng, n, length=8, label=lambda i: i % 3 or None):
    vectors = rng.normal(size=(n, length)).astype(np.float32)
    vectors[n // 2:n // 2 + 20] = vectors[0]            # copies
    return [(i * 5, [float(x) for x in v], label(i), "other") for i, v in enumerate(vectors)]


def odd_rows(length=8):
    return [(10_001, None, 1, None), (10_002, [float("nan")] * length, None, None), (10_003, [], 1, None),
            (10_004, [None] + [1.0] * (length - 1), 2, None), (10_005, [float("inf")] * length, 2, None)]


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def test_masks_find_the_nearest_entry():
    rng = np.random.default_rng(1)
    for n in (1, 5, 70, 256):
        entries = rng.integers(-40, 40, (n, 4))
        parts = np.concatenate([rng.integers(-60, 60, (500, 4)), entries])
        squared = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, error = EntryMasks(entries).nearest(parts)
        assert (entry == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()


def test_codes_equal_plain_quantisation(spark):
    data = rows(np.random.default_rng(2), 400)
    x = np.floor(np.array([r[1] for r in data], np.float64) * 1024).astype(np.int64).reshape(-1, 4, 2)
    books = x[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        squared = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        code, error = squared.argmin(axis=2), squared.min(axis=2).sum(axis=0)
        for p in range(4 if turn < 4 else 0):
            for e in np.unique(code[p]):
                books[p, e] = x[code[p] == e, p].sum(axis=0) // (code[p] == e).sum()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = {}
    for r, e in zip(data, error):
        labels[r[2]] = labels.get(r[2], 0) + e
    found = {r["vec_id"]: r for r in compress_vectors(frame(spark, data + odd_rows())).collect()}
    assert len(found) == len(data)
    for i, r in enumerate(data):
        row = found[r[0]]
        assert row["code"] == bytes(code[:, i].tolist()).hex() and row["error"] == error[i]
        assert row["label_error"] == labels[r[2]] and row["codebooks_sha256"] == digest


def test_codes_of_few_or_unfit_vectors(spark):
    assert compress_vectors(frame(spark, odd_rows())).count() == 0
    one = compress_vectors(frame(spark, [(1, [0.5, -0.5, 0.0, 2.0], None, "")])).collect()
    assert [(r["code"], r["error"]) for r in one] == [("00000000", 0)]
    with pytest.raises(ValueError):
        compress_vectors(frame(spark, [(1, [1.0] * 8, 1, ""), (2, [1.0] * 4, 1, "")]))


def exact_neighbours(data, queries, k):
    ids = np.array([r[0] for r in data])
    x = np.array([r[1] for r in data], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = np.round(x @ x[ids == q][0], 12)
        order = [i for i in np.lexsort([ids, -score]) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), score[i]) for i in order]
    return out


def test_neighbours_against_brute_force(spark):
    data = rows(np.random.default_rng(3), 3000, length=16)
    table = frame(spark, data + odd_rows(16) + [(10_010, [0.0] * 16, 1, "")])
    want = exact_neighbours(data, [r[0] for r in data if r[0] % 50 == 0], 5)
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found.keys() == want.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    # Copies tie at a cosine of one and come in order of their ids.
    assert [v for v, _ in found[0]] == [v for v, _ in want[0]]
    scores = dict(pair for q in want for pair in [((q, v), s) for v, s in want[q]])
    for q, pairs in found.items():
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
        assert all(abs(scores[q, v] - s) < 1e-9 for v, s in pairs if (q, v) in scores)


def test_neighbours_of_few_vectors(spark):
    few = frame(spark, [(50, [1.0, 0.0], 1, ""), (51, [2.0, 0.0], 1, ""), (52, [-1.0, 1e-30], 1, "")])
    found = nearest_neighbours(few, few.filter("vec_id = 50")).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 9)) for r in found] == [(51, 1.0), (52, -1.0)]
    none = frame(spark, odd_rows())
    assert nearest_neighbours(none, none).count() == 0
