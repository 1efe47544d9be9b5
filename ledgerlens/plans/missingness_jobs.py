"""Missing-data diagnostics over the labelled feature table.

Anchors are firm size (log total assets) and the label. Unless stated
otherwise, the features tested are the catalogue features with at least one
NULL, except the size anchor itself and the unscaled accrual level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import missingness as mz
from ledgerlens.operators.ratios import FEATURE_NAMES
from ledgerlens.plans.feature_jobs import FEATURE_TABLE_SQL, build_features
from ledgerlens.session import materialize

# Key ratios whose joint missingness patterns are tested.
PATTERN_COLUMNS = ["roa", "current_ratio", "debt_to_assets", "asset_growth", "ni_growth",
                   "quick_ratio", "cfo_to_assets", "equity_to_assets", "inventory_to_assets",
                   "receivables_to_assets", "log_assets", "fcf_to_assets", "accruals"]

CANDIDATES = [f for f in FEATURE_NAMES if f not in ("log_assets", "total_accruals")]
REPORT_CANDIDATES = [f for f in FEATURE_NAMES if f != "total_accruals"]


def _features(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The named features with the size anchor and the label, written once for the
    passes that follow."""
    return materialize(build_features(spark, data_dir, list(dict.fromkeys([*columns, mz.SIZE]))))


def _tested(ft: DataFrame, candidates=CANDIDATES) -> list[str]:
    return mz.features_with_nulls(ft, candidates)


def missing_vs_observed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _features(spark, data_dir, CANDIDATES)
    return mz.missing_vs_observed(ft, _tested(ft))


def welch_missingness_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _features(spark, data_dir, CANDIDATES)
    return mz.welch_tests(ft, _tested(ft), [mz.SIZE, mz.LABEL])


def mechanism_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _features(spark, data_dir, CANDIDATES)
    return mz.mechanism_screen(ft, _tested(ft))


# Key ratios screened by name, whatever their missing share (the size
# anchor itself is left out).
NAMED_SCREEN_FEATURES = [c for c in PATTERN_COLUMNS if c != mz.SIZE]


def mechanism_screen_named(spark: SparkSession, data_dir: str,
                           features: list[str] | None = None) -> DataFrame:
    """Size-based mechanism screen over a chosen feature list with no
    minimum-missing guard: each named feature gets a verdict whenever the
    Welch test is defined, and "n/a" only when it is not (for example a
    feature with no NULLs)."""
    features = list(features or NAMED_SCREEN_FEATURES)
    return mz.mechanism_screen(_features(spark, data_dir, features), features, min_missing=0)


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return mz.missingness_patterns(build_features(spark, data_dir, PATTERN_COLUMNS), PATTERN_COLUMNS)


def littles_mcar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return mz.littles_test(_features(spark, data_dir, PATTERN_COLUMNS), PATTERN_COLUMNS)


def missingness_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _features(spark, data_dir, CANDIDATES)
    return mz.missingness_logit(ft, _tested(ft))


def missing_mechanism_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _features(spark, data_dir, REPORT_CANDIDATES)
    return mz.nested_mechanism_report(ft, _tested(ft, REPORT_CANDIDATES))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). The tested-feature list depends on the
# data, so these statements cover every candidate and keep those with NULLs.
# ---------------------------------------------------------------------------

def _mvo(f: str) -> str:
    return f"""SELECT '{f}' AS feature, count({f}) AS n_obs, count(*) - count({f}) AS n_missing,
      100.0 * (count(*) - count({f})) / count(*) AS pct_missing,
      avg(log_assets) FILTER (WHERE {f} IS NOT NULL) AS size_mean_obs,
      avg(log_assets) FILTER (WHERE {f} IS NULL) AS size_mean_miss,
      avg(target) FILTER (WHERE {f} IS NOT NULL) AS target_mean_obs,
      avg(target) FILTER (WHERE {f} IS NULL) AS target_mean_miss FROM ft"""


MISSING_VS_OBSERVED_MEANS_SQL = (f"WITH ft AS ({FEATURE_TABLE_SQL}), m AS ("
                                 + "\nUNION ALL ".join(_mvo(f) for f in CANDIDATES)
                                 + ") SELECT * FROM m WHERE n_missing > 0")

MISSINGNESS_PATTERNS_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL})
SELECT {" || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in PATTERN_COLUMNS)} AS pattern,
       count(*) AS n_rows, [{", ".join(f"avg({c})" for c in PATTERN_COLUMNS)}] AS means
FROM ft GROUP BY 1"""
