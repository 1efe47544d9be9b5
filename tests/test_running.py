"""Exact quantiles and running sums against numpy on made-up groups."""

import numpy as np
import pytest

from ledgerlens.operators.running import exact_quantiles

QS = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]


def _order_statistic(v, q):
    """Linear interpolation at position q (n - 1) of sorted values."""
    pos = q * (len(v) - 1)
    k = int(np.floor(pos))
    frac = pos - k
    lo, hi = v[k], v[min(k + 1, len(v) - 1)]
    if frac == 0 or lo == hi:
        return lo
    if np.isinf(lo) or np.isinf(hi):
        return (1 - frac) * lo + frac * hi
    return lo + frac * (hi - lo)


@pytest.mark.parametrize("ordered", [40, 10**6], ids=["many steps", "one step"])
def test_exact_quantiles_match_numpy(spark, ordered):
    rng = np.random.RandomState(5)
    rows = []
    groups = {
        "wide": rng.normal(0, 1e6, 5000),
        "narrow": rng.uniform(0.5, 0.5001, 3000),
        "ties": rng.randint(0, 4, 2000).astype(float),
        "one": np.array([7.0]),
        "two": np.array([1.0, 4.0]),
        "inf": np.array([1.0, 2.0, np.inf, -np.inf]),
    }
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows += [("wide", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.qi): r.quantile
           for r in exact_quantiles(df, ["g"], "v", QS, ordered_levels=ordered).collect()}
    assert not any(k[0] == "nothing" for k in got)
    for g, vals in groups.items():
        for i, q in enumerate(QS):
            exp = _order_statistic(np.sort(vals), q)
            a = got[(g, i)]
            if np.isinf(exp):
                assert a == exp
            else:
                assert a == pytest.approx(exp, rel=1e-12, abs=1e-12), (g, q)


@pytest.mark.parametrize("ordered", [40, 10**6], ids=["many steps", "one step"])
def test_exact_quantiles_without_groups(spark, ordered):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "v double")
    got = {r.qi: r.quantile for r in exact_quantiles(df, [], "v", [0.01, 0.99],
                                                      ordered_levels=ordered).collect()}
    assert got[0] == pytest.approx(1.04) and got[1] == pytest.approx(96.16)


def test_exact_quantiles_of_overlapping_sets(spark):
    rng = np.random.RandomState(6)
    rows = [("a" if i % 3 else "b", 2014 + i % 5, float(v)) for i, v in enumerate(rng.normal(size=3000))]
    df = spark.createDataFrame(rows, "g string, year int, v double")
    years = {"early": [2014, 2015], "most": [2014, 2015, 2016, 2017], "late": [2018]}
    sets = spark.createDataFrame([(y, s) for s, ys in years.items() for y in ys], "year int, set string")
    got = {(r.g, r["set"], r.qi): r.quantile
           for r in exact_quantiles(df, ["g"], "v", QS, of="year", sets=sets, ordered_levels=50).collect()}
    assert len(got) == 2 * 3 * len(QS)
    for (g, name, qi), found in got.items():
        vals = np.sort([v for h, y, v in rows if h == g and y in years[name]])
        assert found == pytest.approx(_order_statistic(vals, QS[qi]), rel=1e-12)
