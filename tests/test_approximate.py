"""Approximate-quantile jobs stay within their rank-error bound."""

import bisect

import pytest

from ledgerlens.operators.ratios import FEATURE_NAMES
from ledgerlens.plans import feature_jobs as fj
from ledgerlens.plans import profiling_jobs as pj
from ledgerlens.plans import split_jobs as sj
from tests.oracle import sf_dir

BOUND = 0.001


def _within(values, got, q):
    """True when some position of ``got`` in the sorted values lies within
    BOUND * n of rank q * n."""
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got) - 1
    target = q * n
    if lo > hi:
        return False
    slack = BOUND * n + 1
    return lo - slack <= target <= hi + slack


@pytest.fixture(scope="module")
def table(spark):
    ft = fj.build_features(spark, sf_dir("sf0.01"))
    pdf = ft.toPandas()
    return ft, pdf


def test_approx_column_profile(spark, table):
    ft, pdf = table
    got = {r.column: r for r in pj.approx_column_profile(spark, sf_dir("sf0.01")).collect()}
    exact = {r.column: r for r in pj.column_stats(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for c, r in got.items():
        assert r.n_missing == exact[c].n_missing and r.mean == pytest.approx(exact[c].mean)
        vals = sorted(float(v) for v in pdf[c].dropna())
        if vals:
            assert _within(vals, r.median, 0.5), c


def test_approx_tail_summary(spark, table):
    ft, pdf = table
    for r in pj.approx_tail_summary(spark, sf_dir("sf0.01")).collect():
        vals = sorted(float(v) for v in pdf[r.feature].dropna())
        assert r.n == len(vals)
        if vals:
            assert _within(vals, r.p99, 0.99), r.feature


def test_approx_winsor_bounds(spark, table):
    ft, pdf = table
    plan = sj.split_plan(ft)
    got = sj.approx_winsor_bounds(spark, sf_dir("sf0.01")).collect()
    assert len(got) == len(plan.split_names()) * len(FEATURE_NAMES)
    for r in got:
        years = plan.train_years(r.split)
        vals = sorted(float(v) for v in pdf[pdf.fyear.isin(years)][r.feature].dropna())
        if vals:
            assert _within(vals, r.lower, 0.01) and _within(vals, r.upper, 0.99)
