"""Drift of features against the baseline years, by hand and by plain Python."""

import math
import random

import pytest

from ledgerlens.operators.profiling import feature_drift


def by_hand(baseline, year):
    """The index over ten bins and missing values, from the rule itself."""
    values = sorted(v for v in baseline if v is not None)
    bounds = [values[math.ceil(k * len(values) / 10 - 1e-12) - 1] for k in range(1, 10)]

    def shares(rows):
        bins = [10 if v is None else sum(b < v for b in bounds) for v in rows]
        return [max(bins.count(i) / len(rows), 0.0001) for i in range(11)]

    return sum((c - b) * math.log(c / b) for b, c in zip(shares(baseline), shares(year)))


def test_shifted_equal_and_missing_features(spark):
    rng = random.Random(7)
    old = [(2014 + i % 3, rng.gauss(0, 1), float(i % 10), None, 1.0) for i in range(300)]
    new = [(2017, v + 1, w, 5.0, None if i % 2 else 1.0) for i, (_, v, w, _, _) in enumerate(old)]
    new += [(2018, 0.0, 1.0, None, 1.0)]
    df = spark.createDataFrame(old + new, "fyear int, shifted double, equal double, nothing double, same double")
    cols = ["shifted", "equal", "nothing", "same"]
    found = {(r.feature, r.fyear): r for r in feature_drift(df, cols, [2014, 2015, 2016], [2017, 2018]).collect()}
    assert len(found) == 8
    assert found["equal", 2017].psi == pytest.approx(0.0, abs=1e-12)
    assert found["nothing", 2017].psi is None and found["nothing", 2017].baseline_pct_missing == 100.0
    assert found["same", 2017].pct_missing == 50.0 and found["same", 2017].n_rows == 300
    for place, name in ((1, "shifted"), (4, "same")):
        want = by_hand([r[place] for r in old], [r[place] for r in new if r[0] == 2017])
        assert found[name, 2017].psi == pytest.approx(want, rel=1e-9) and want > 0.1
    alone = {r.feature: r for r in feature_drift(df, cols, [2014, 2015, 2016], [2017]).collect()}
    assert all(alone[c] == found[c, 2017] for c in cols)
