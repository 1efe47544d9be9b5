"""Splits, class weights and leak-free preprocessing over the labelled
feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import preprocessing as pp
from ledgerlens.operators import splits as sp
from ledgerlens.operators.ratios import FEATURE_NAMES, GROUPS, features_of_groups
from ledgerlens.plans.feature_jobs import FEATURE_TABLE_SQL, build_features
from ledgerlens.session import materialize


def split_plan(ft: DataFrame) -> sp.SplitPlan:
    return sp.plan_splits(sp.distinct_periods(ft))


def counts_and_plan(spark: SparkSession, data_dir: str) -> tuple[DataFrame, sp.SplitPlan]:
    """Rows and positives per fiscal year, a row each, and the splits of those years."""
    counts = sp.year_counts(build_features(spark, data_dir, []))
    rows = counts.collect()
    return spark.createDataFrame(rows, counts.schema), sp.plan_splits([r["fyear"] for r in rows])


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.temporal_holdout(*counts_and_plan(spark, data_dir))


def walkforward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.walkforward_folds(*counts_and_plan(spark, data_dir))


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.fold_class_balance(*counts_and_plan(spark, data_dir))


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_weights(*counts_and_plan(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.class_weights(*counts_and_plan(spark, data_dir))


def split_rows(ft: DataFrame, plan: sp.SplitPlan) -> DataFrame:
    """Feature rows tagged with every split (and role) that uses their year."""
    return ft.join(F.broadcast(sp.split_table(ft.sparkSession, plan)), "fyear", "inner")


def training_years(spark: SparkSession, plan: sp.SplitPlan) -> DataFrame:
    return sp.split_table(spark, plan).filter(F.col("role") == "train").select("fyear", "split")


def _preprocessing_stats(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    ft = materialize(build_features(spark, data_dir, FEATURE_NAMES))
    return pp.fit_stats(ft, FEATURE_NAMES, training_years(spark, split_plan(ft)), approx=approx)


def preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preprocessing_stats(spark, data_dir, approx=False)


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preprocessing_stats(spark, data_dir, approx=True)


def preprocessed_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's rows (folds: train and val years; 'final' and 'deploy':
    all years) with its own fitted preprocessing applied."""
    ft = materialize(build_features(spark, data_dir, FEATURE_NAMES))
    plan = split_plan(ft)
    stats = pp.fit_stats(ft, FEATURE_NAMES, training_years(spark, plan))
    covered = split_rows(ft, plan)
    out = pp.apply_stats(covered, stats, FEATURE_NAMES, scale=True)
    return out.select("split", "gvkey", "fyear", F.col("target").alias("label"), "x", "missing")


def feature_selection_by_groups(spark: SparkSession, data_dir: str,
                                groups: list[str] | None = None) -> DataFrame:
    """Model input of the chosen feature groups (default: all), in group
    order without repeats. A feature missing from the table fails the job."""
    ft = build_features(spark, data_dir)
    feats = features_of_groups(GROUPS if groups is None else groups)
    absent = [f for f in feats if f not in ft.columns]
    if absent:
        raise ValueError(f"feature table lacks {absent}")
    return ft.select("gvkey", "fyear", F.col("target").alias("label"),
                     F.array(*[F.col(f) for f in feats]).alias("x"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_YEARS = f"""WITH ft AS ({FEATURE_TABLE_SQL}),
y AS (SELECT fyear, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_pos
      FROM ft WHERE fyear IS NOT NULL GROUP BY fyear),
r AS (SELECT *, row_number() OVER (ORDER BY fyear) - 1 AS i, count(*) OVER () AS m FROM y),
h AS (SELECT *, CASE WHEN i >= m - 2 THEN 'test' WHEN i = m - 3 THEN 'final_val'
                     ELSE 'final_train' END AS role FROM r),
tv AS (SELECT * FROM h WHERE role <> 'test'),
k AS (SELECT i AS vi, i - greatest(4, (SELECT count(*) FROM tv) - 3) AS fold FROM tv
      WHERE i >= greatest(4, (SELECT count(*) FROM tv) - 3)),
wf AS (SELECT k.fold, tv.fyear, CASE WHEN tv.i = k.vi THEN 'val' ELSE 'train' END AS role,
              tv.n_rows, tv.n_pos FROM k JOIN tv ON tv.i <= k.vi),
sp AS (SELECT 'fold' || fold AS split, fyear, role, n_rows, n_pos FROM wf
       UNION ALL SELECT 'final', fyear, CASE role WHEN 'final_train' THEN 'train'
                 WHEN 'final_val' THEN 'val' ELSE 'test' END, n_rows, n_pos FROM h
       UNION ALL SELECT 'deploy', fyear, CASE WHEN role = 'test' THEN 'test' ELSE 'train' END,
                 n_rows, n_pos FROM h)"""

TEMPORAL_HOLDOUT_SQL = f"{_YEARS} SELECT fyear, role, n_rows, n_pos FROM h"

WALKFORWARD_FOLDS_SQL = f"{_YEARS} SELECT CAST(fold AS INT) AS fold, fyear, role, n_rows, n_pos FROM wf"

FOLD_CLASS_BALANCE_SQL = f"""{_YEARS},
s AS (SELECT 'fold' || fold AS split, role, n_rows, n_pos FROM wf
      UNION ALL SELECT 'final', role, n_rows, n_pos FROM h)
SELECT split, role, sum(n_rows)::BIGINT AS n_rows, sum(n_pos)::BIGINT AS n_pos,
       sum(n_pos) / sum(n_rows) AS pos_share FROM s GROUP BY split, role"""

_TRAIN_COUNTS = """t AS (SELECT split, sum(n_pos)::BIGINT AS n_pos, sum(n_rows - n_pos)::BIGINT AS n_neg
      FROM sp WHERE role = 'train' GROUP BY split)"""

SAMPLE_WEIGHTS_SQL = f"""{_YEARS}, {_TRAIN_COUNTS}
SELECT split, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN n_neg / n_pos ELSE 1.0 END AS pos_weight FROM t"""

CLASS_WEIGHTS_SQL = f"""{_YEARS}, {_TRAIN_COUNTS}
SELECT split, 0 AS target, n_neg AS n_class,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (n_pos + n_neg) / (2 * n_neg) ELSE 1.0 END AS weight FROM t
UNION ALL
SELECT split, 1, n_pos,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (n_pos + n_neg) / (2 * n_pos) ELSE 1.0 END FROM t"""


def _stats_sql(f: str) -> str:
    lo = f"quantile_cont({f}, 0.01)"
    hi = f"quantile_cont({f}, 0.99)"
    return f"""SELECT split, '{f}' AS feature, lo AS lower, hi AS upper,
      coalesce(avg(c), 0) AS mean, coalesce(avg(coalesce(c, m)), 0) AS scale_mean,
      CASE WHEN coalesce(stddev_pop(coalesce(c, m)), 0) = 0 THEN 1
           ELSE stddev_pop(coalesce(c, m)) END AS scale_std
    FROM (SELECT split, lo, hi, c, avg(c) OVER (PARTITION BY split) AS m FROM (
      SELECT split, lo, hi, CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END AS c FROM (
        SELECT split, {f} AS v, {lo} OVER (PARTITION BY split) AS lo,
               {hi} OVER (PARTITION BY split) AS hi FROM tr)))
    GROUP BY split, lo, hi"""


_TRAIN_ROWS = """tr AS (SELECT sp.split, ft.* FROM ft JOIN sp ON sp.fyear = ft.fyear
                        WHERE sp.role = 'train')"""
_STATS_UNION = "\nUNION ALL ".join(_stats_sql(f) for f in FEATURE_NAMES)

PREPROCESSING_STATS_SQL = f"{_YEARS}, {_TRAIN_ROWS}\n{_STATS_UNION}"


def _design_x(i: int, f: str) -> str:
    clipped = f"CASE WHEN {f} < lo_{i} THEN lo_{i} WHEN {f} > hi_{i} THEN hi_{i} ELSE {f} END"
    return f"(coalesce({clipped}, mu_{i}) - sm_{i}) / ss_{i}"


_PIVOT = ", ".join(
    f"max({col}) FILTER (WHERE feature = '{f}') AS {alias}_{i}"
    for i, f in enumerate(FEATURE_NAMES)
    for col, alias in (("lower", "lo"), ("upper", "hi"), ("mean", "mu"), ("scale_mean", "sm"),
                       ("scale_std", "ss")))

PREPROCESSED_DESIGN_MATRIX_SQL = f"""{_YEARS}, {_TRAIN_ROWS},
st AS ({_STATS_UNION}),
w AS (SELECT split, {_PIVOT} FROM st GROUP BY split),
cov AS (SELECT sp.split, ft.* FROM ft JOIN sp ON sp.fyear = ft.fyear)
SELECT cov.split, gvkey, fyear, target AS label,
  [{", ".join(_design_x(i, f) for i, f in enumerate(FEATURE_NAMES))}] AS x,
  [{", ".join(f"CAST({f} IS NULL AS TINYINT)" for f in FEATURE_NAMES)}] AS missing
FROM cov JOIN w ON w.split = cov.split"""

FEATURE_SELECTION_BY_GROUPS_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL})
SELECT gvkey, fyear, target AS label, [{", ".join(features_of_groups())}] AS x FROM ft"""
