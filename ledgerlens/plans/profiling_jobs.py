"""Profiles of the clean panel and the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import profiling as prof
from ledgerlens.operators.ratios import FEATURE_NAMES, source_items, with_features
from ledgerlens.operators.splits import distinct_periods, plan_splits
from ledgerlens.plans.cleaning_jobs import CLEAN_PANEL_SQL, clean_panel
from ledgerlens.plans.feature_jobs import FEATURE_TABLE_SQL, build_features
from ledgerlens.sources.filings import AMOUNT_COLUMNS, FILING_COLUMNS
from ledgerlens.session import materialize, table_path
from ledgerlens.sources.filings import read_var_labels

# Features summarised by the tail summary: all but the unscaled accrual level.
TAIL_FEATURES = [f for f in FEATURE_NAMES if f != "total_accruals"]

# Raw accounting items of the named-variable summary.
NAMED_ITEMS = ["at", "niadj", "lt", "act", "lct", "che", "rect", "invt", "ppent", "dltt",
               "dlc", "seq", "oancf", "capx"]


# Columns left out of the all-numeric tail summary: what a filing has besides
# amounts and prices, and where it was loaded from.
METADATA_COLUMNS = {*FILING_COLUMNS, "source_line"} - {*AMOUNT_COLUMNS, "prcc_c", "prcc_f"}


def numeric_tail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail summary of every numeric column of the labelled table (label,
    features, raw items, helpers) except identifiers and load metadata."""
    ft = materialize(build_features(spark, data_dir))
    cols = [c for c in prof.numeric_columns(ft) if c not in METADATA_COLUMNS]
    return prof.tail_summary(ft, cols)


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe(build_features(spark, data_dir, FEATURE_NAMES), FEATURE_NAMES)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(materialize(build_features(spark, data_dir)))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(build_features(spark, data_dir), approx=True)


def tail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.tail_summary(materialize(build_features(spark, data_dir, TAIL_FEATURES)), TAIL_FEATURES)


def approx_tail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.tail_summary(build_features(spark, data_dir, TAIL_FEATURES), TAIL_FEATURES, approx=True)


def detailed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.detailed_summary(materialize(build_features(spark, data_dir, FEATURE_NAMES)), FEATURE_NAMES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_balance(build_features(spark, data_dir, []))


def feature_missing_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_share_by_period(build_features(spark, data_dir, FEATURE_NAMES), FEATURE_NAMES)


def missing_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_share_ranking(build_features(spark, data_dir))


def labelled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_var_labels(spark, table_path(data_dir, "var_labels"))
    profile = prof.column_profile(materialize(clean_panel(spark, data_dir)))
    return prof.attach_labels(profile, labels).select(
        "column", "label", "median", "mean", "std", "n_missing", "pct_missing")


def named_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.named_summary(materialize(clean_panel(spark, data_dir, keep=NAMED_ITEMS)),
                              NAMED_ITEMS)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved, in every year after the final training years,
    from its distribution in these years. Covers the latest year, which has no labels."""
    panel = clean_panel(spark, data_dir, keep=source_items(FEATURE_NAMES))
    keyed = F.col("gvkey").isNotNull() & F.col("fyear").isNotNull()
    rows = materialize(with_features(panel).filter(keyed).select("fyear", *FEATURE_NAMES))
    labelled = distinct_periods(build_features(spark, data_dir, []))
    training = plan_splits(labelled).final_train
    later = [y for y in distinct_periods(rows) if y > max(training)]
    return prof.feature_drift(rows, FEATURE_NAMES, training, later)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): one SELECT per column, glued by UNION ALL.
# ---------------------------------------------------------------------------

_FT_INTS = ["fyear", "ismod", "target", "source_line"]
_FT_DOUBLES = FEATURE_NAMES + ["at", "niadj", "act", "che", "rect", "invt", "ppent", "lt", "lct",
                               "ap", "dlc", "dltt", "seq", "oibdp", "ebit", "xint", "oancf",
                               "capx", "prcc_c", "prcc_f", "total_debt", "fcf"]
_FT_ALL = ["gvkey", "fyear", "datadate", "conm", "indfmt", "datafmt", "consol", "ismod",
           "target"] + FEATURE_NAMES + ["popsrc", "curcd", "at", "niadj", "act", "che", "rect",
                                         "invt", "ppent", "lt", "lct", "ap", "dlc", "dltt", "seq",
                                         "oibdp", "ebit", "xint", "oancf", "capx", "prcc_c",
                                         "prcc_f", "loaded_at", "source_file", "source_line",
                                         "total_debt", "fcf"]
_CLEAN_NUMERIC = ["fyear", "ismod", "at", "niadj", "act", "che", "rect", "invt", "ppent", "lt",
                  "lct", "ap", "dlc", "dltt", "seq", "oibdp", "ebit", "xint", "oancf", "capx",
                  "prcc_c", "prcc_f", "source_line"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


def _profile_sql(src: str, cols: list[str]) -> str:
    return _union([
        f"""SELECT '{c}' AS "column", quantile_cont(CAST("{c}" AS DOUBLE), 0.5) AS median,
        avg(CAST("{c}" AS DOUBLE)) AS mean, stddev_samp(CAST("{c}" AS DOUBLE)) AS std,
        count(*) - count("{c}") AS n_missing,
        100.0 * (count(*) - count("{c}")) / count(*) AS pct_missing FROM {src}"""
        for c in cols])


NUMERIC_TAIL_SUMMARY_SQL = f"WITH ft AS ({FEATURE_TABLE_SQL}) " + _union([
    f"""SELECT '{c}' AS feature, count("{c}") AS n, count(*) - count("{c}") AS n_missing,
    avg("{c}") AS mean, stddev_samp("{c}") AS std, quantile_cont("{c}", 0.99) AS p99 FROM ft"""
    for c in _FT_INTS + _FT_DOUBLES if c not in METADATA_COLUMNS])

COLUMN_STATS_SQL = f"WITH ft AS ({FEATURE_TABLE_SQL}) {_profile_sql('ft', _FT_INTS + _FT_DOUBLES)}"

FEATURE_DESCRIBE_SQL = f"WITH ft AS ({FEATURE_TABLE_SQL}) " + _union([
    f"""SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean,
    stddev_samp({c}) AS std, min({c}) AS min, max({c}) AS max FROM ft""" for c in FEATURE_NAMES])

TAIL_SUMMARY_SQL = f"WITH ft AS ({FEATURE_TABLE_SQL}) " + _union([
    f"""SELECT '{c}' AS feature, count({c}) AS n, count(*) - count({c}) AS n_missing,
    avg({c}) AS mean, stddev_samp({c}) AS std, quantile_cont({c}, 0.99) AS p99 FROM ft"""
    for c in TAIL_FEATURES])


def _detail(c: str) -> str:
    q = ", ".join(f"round_even(quantile_cont({c}, {p}), 3) AS p{int(round(p * 100))}"
                  for p in prof.DETAIL_PERCENTILES)
    return f"""SELECT '{c}' AS feature, count({c}) AS count, round_even(avg({c}), 3) AS mean,
    round_even(stddev_samp({c}), 3) AS std, round_even(min({c}), 3) AS min, {q},
    round_even(max({c}), 3) AS max,
    round_even(CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0
               ELSE skewness({c}) END, 3) AS skew,
    round_even(CASE WHEN count({c}) < 4 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0
               ELSE kurtosis({c}) END, 3) AS kurt FROM ft"""


DETAILED_SUMMARY_SQL = (f"WITH ft AS ({FEATURE_TABLE_SQL}) "
                        + _union([_detail(c) for c in FEATURE_NAMES]))

CLASS_BALANCE_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL})
SELECT target, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ft) AS share
FROM ft GROUP BY target"""

FEATURE_MISSING_SHARE_BY_YEAR_SQL = f"WITH ft AS ({FEATURE_TABLE_SQL}) " + _union([
    f"""SELECT fyear, '{c}' AS feature, count(*) AS n_rows, count(*) - count({c}) AS n_missing,
    100.0 * (count(*) - count({c})) / count(*) AS pct_missing FROM ft GROUP BY fyear"""
    for c in FEATURE_NAMES])

MISSING_SHARE_RANKING_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL}), m AS (
""" + _union([
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS n_missing,
    100.0 * (count(*) - count("{c}")) / count(*) AS pct_missing FROM ft""" for c in _FT_ALL]) + """)
SELECT CAST(row_number() OVER (ORDER BY pct_missing DESC, "column") AS INT) AS rank,
       "column", n_missing, pct_missing, pct_missing > 90 AS over_90 FROM m"""

LABELLED_PROFILE_SQL = f"""WITH clean AS ({CLEAN_PANEL_SQL}), p AS ({_profile_sql('clean', _CLEAN_NUMERIC)})
SELECT p."column", v.label, p.median, p.mean, p.std, p.n_missing, p.pct_missing
FROM p LEFT JOIN var_labels v ON v.code = p."column"
"""

NAMED_VARIABLE_SUMMARY_SQL = f"WITH clean AS ({CLEAN_PANEL_SQL}) " + _union([
    f"""SELECT '{c}' AS variable, count("{c}") AS n, avg("{c}") AS mean,
    stddev_samp("{c}") AS std, quantile_cont("{c}", 0.5) AS median,
    count(*) - count("{c}") AS n_missing FROM clean""" for c in NAMED_ITEMS])
