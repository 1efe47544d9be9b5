"""Missingness tests against independent numpy computations."""

import math

import numpy as np
import pytest

from ledgerlens.functions.distributions import chi2_sf, t_two_sided
from ledgerlens.operators import missingness


def _newton(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        h = X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    return b, se, ll


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.RandomState(7)
    n = 3000
    size = rng.normal(5, 2, n)
    target = rng.binomial(1, 0.5, n)
    # Made-up features: "a" goes missing more for large firms, "b" at random.
    pa = 1 / (1 + np.exp(-(-3 + 0.5 * size)))
    a = np.where(rng.uniform(size=n) < pa, None, rng.normal(size=n))
    b = np.where(rng.uniform(size=n) < 0.1, None, rng.normal(size=n))
    rows = [(float(s), int(t), None if x is None else float(x), None if z is None else float(z))
            for s, t, x, z in zip(size, target, a, b)]
    df = spark.createDataFrame(rows, "log_assets double, target int, a double, b double")
    return df, size, target, a, b


def test_logit_matches_numpy(planted):
    df, size, target, a, b = planted
    got = {r.feature: r for r in missingness.missingness_logit(df, ["a", "b"]).collect()}
    X = np.column_stack([np.ones(len(size)), size, target])
    for f, col in (("a", a), ("b", b)):
        y = np.array([v is None for v in col], dtype=float)
        beta, se, ll = _newton(X, y)
        r = got[f]
        assert r.status == "ok"
        assert [r.b0, r.b_size, r.b_target] == pytest.approx(list(beta), rel=1e-6, abs=1e-8)
        p_size = math.erfc(abs(beta[1] / se[1]) / math.sqrt(2))
        assert r.p_size == pytest.approx(p_size, rel=1e-5, abs=1e-300)
        n1, n = y.sum(), len(y)
        ll0 = n1 * math.log(n1 / n) + (n - n1) * math.log(1 - n1 / n)
        assert r.pseudo_r2 == pytest.approx(1 - ll / ll0, rel=1e-6)
    assert got["a"].verdict == "MAR" and "size" in got["a"].predictors
    assert got["b"].verdict == "MCAR"


def test_separated_missingness_has_no_fit(spark):
    # Made-up features: "full" is missing exactly above a size, "part" only
    # where the label is 1.
    rows = [(float(i), int(i % 2), None if i >= 150 else 1.0, None if i % 2 and i % 3 else 1.0)
            for i in range(300)]
    df = spark.createDataFrame(rows, "log_assets double, target int, full double, part double")
    for report in (missingness.missingness_logit, missingness.nested_mechanism_report):
        for r in report(df, ["full", "part"]).collect():
            assert r.status == "failed" and r.verdict is None and r.pseudo_r2 is None


def test_nested_report(planted):
    df, *_ = planted
    got = {r.feature: r for r in missingness.nested_mechanism_report(df, ["a", "b"]).collect()}
    assert got["a"].verdict.startswith("MAR (Size")
    assert got["b"].verdict == "MCAR"


def test_welch_matches_formula(planted):
    df, size, target, a, b = planted
    got = {(r.feature, r.anchor): r for r in
           missingness.welch_tests(df, ["a"], ["log_assets"]).collect()}
    r = got[("a", "log_assets")]
    obs = np.array([s for s, v in zip(size, a) if v is not None])
    mis = np.array([s for s, v in zip(size, a) if v is None])
    va, vb = obs.var(ddof=1) / len(obs), mis.var(ddof=1) / len(mis)
    t = (obs.mean() - mis.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(obs) - 1) + vb ** 2 / (len(mis) - 1))
    assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(dof, rel=1e-9)
    assert r.p == pytest.approx(t_two_sided(t, dof), rel=1e-9)


def test_small_groups_give_no_test(spark):
    df = spark.createDataFrame([(1.0, 0, None), (2.0, 1, 1.0), (3.0, 0, 2.0)],
                               "log_assets double, target int, a double")
    r = missingness.welch_tests(df, ["a"], ["log_assets"]).first()
    assert r.t is None and r.df is None and r.p is None


def test_tails():
    assert t_two_sided(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert chi2_sf(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi2_sf(10.0, 7) == pytest.approx(0.1885734675, rel=1e-8)


def test_screen_without_missing_guard(spark):
    rng = np.random.RandomState(11)
    n = 2000
    size = rng.normal(5, 2, n)
    # Made-up feature "c": NULL only on the 10 largest firms, too few rows for
    # the default minimum-missing guard.
    largest = set(np.argsort(size)[-10:])
    rows = [(float(s), 0 if i % 2 else 1, None if i in largest else float(rng.normal()))
            for i, s in enumerate(size)]
    df = spark.createDataFrame(rows, "log_assets double, target int, c double")
    guarded = missingness.mechanism_screen(df, ["c"]).collect()[0]
    assert guarded.n_missing == 10 and guarded.verdict == "n/a"
    open_ = missingness.mechanism_screen(df, ["c"], min_missing=0).collect()[0]
    assert open_.verdict == "MAR" and open_.direction == "large firms"
    obs = np.array([s for i, s in enumerate(size) if i not in largest])
    mis = np.array([s for i, s in enumerate(size) if i in largest])
    assert open_.size_mean_obs == pytest.approx(obs.mean(), rel=1e-9)
    assert open_.size_mean_miss == pytest.approx(mis.mean(), rel=1e-9)
