"""Evaluation reports over labelled rows scored by a model-free stand-in:
p = round(1 / (1 + exp(20 roa)), 3), since a low return on assets tends to
rise the next year. They exercise the same evaluation operators the model
trainers use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.feature_jobs import FEATURE_TABLE_SQL, build_features
from ledgerlens.session import materialize


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = build_features(spark, data_dir, ["roa"])
    return ft.select("gvkey", "fyear", F.col("target").alias("label"),
                     F.round(1.0 / (1.0 + F.exp(20.0 * F.col("roa"))), 3).alias("p"))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_metrics(stand_in_scores(spark, data_dir), 0.5)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(stand_in_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(stand_in_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(stand_in_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(stand_in_scores(spark, data_dir))


def metrics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(stand_in_scores(spark, data_dir), "scores")
    aa = ev.auc_ap(scored, groups=["fyear"]).drop("n_neg")
    acc = ev.confusion_metrics(scored, 0.5, groups=["fyear"]).select("fyear", "n", "accuracy")
    return acc.join(aa, "fyear").select("fyear", "n", "n_pos", "auc", "ap", "accuracy")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

SCORES_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL}),
sc AS (SELECT gvkey, fyear, target AS label, round(1.0 / (1.0 + exp(20.0 * roa)), 3) AS p FROM ft)"""

CONFUSION_METRICS_SQL = f"""{SCORES_SQL},
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE label <> 1 AND p < 0.5) AS tn,
  count(*) FILTER (WHERE label <> 1 AND p >= 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND p < 0.5) AS fn,
  count(*) FILTER (WHERE label = 1 AND p >= 0.5) AS tp FROM sc)
SELECT 0.5::DOUBLE AS threshold, n, tn, fp, fn, tp,
  CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN n = 0 THEN NULL WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN n = 0 THEN NULL WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN n = 0 THEN NULL WHEN 2 * tp + fp + fn = 0 THEN 0
       ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

_LEVELS = """lv AS (SELECT {g} p, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label <> 1) AS neg FROM sc GROUP BY ALL)"""

ROC_AUC_SQL = f"""{SCORES_SQL}, {_LEVELS.format(g="")},
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS below FROM lv)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM r"""

AVERAGE_PRECISION_SQL = f"""{SCORES_SQL}, {_LEVELS.format(g="")},
r AS (SELECT pos, neg, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp
      FROM lv)
SELECT sum(pos)::BIGINT AS n_pos,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
FROM r"""

_GRID = ("SELECT i AS grid_index, i * ((0.95::DOUBLE - 0.05::DOUBLE) / 180::DOUBLE) + 0.05::DOUBLE"
         " AS threshold FROM range(181) t(i)")

THRESHOLD_SWEEP_SQL = f"""{SCORES_SQL},
g AS ({_GRID}),
c AS (SELECT g.grid_index::INT AS grid_index, g.threshold,
  count(sc.p) FILTER (WHERE sc.label = 1 AND sc.p >= g.threshold) AS tp,
  count(sc.p) FILTER (WHERE sc.label <> 1 AND sc.p >= g.threshold) AS fp,
  count(sc.p) FILTER (WHERE sc.label <> 1 AND sc.p < g.threshold) AS tn,
  count(sc.p) FILTER (WHERE sc.label = 1 AND sc.p < g.threshold) AS fn
  FROM g LEFT JOIN sc ON TRUE GROUP BY g.grid_index, g.threshold)
SELECT grid_index, threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

BEST_THRESHOLD_SQL = f"""WITH s AS ({THRESHOLD_SWEEP_SQL}),
l AS (SELECT 'accuracy' AS criterion, grid_index, threshold, accuracy AS value, tp + fp + tn + fn AS n FROM s
      UNION ALL SELECT 'f1', grid_index, threshold, f1, tp + fp + tn + fn FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY criterion ORDER BY value DESC, grid_index) AS rk FROM l)
SELECT criterion, CASE WHEN n > 0 THEN grid_index END AS grid_index,
       CASE WHEN n > 0 THEN threshold ELSE 0.5 END AS threshold,
       CASE WHEN n > 0 THEN value END AS value
FROM r WHERE rk = 1"""

METRICS_BY_YEAR_SQL = f"""{SCORES_SQL}, {_LEVELS.format(g="fyear,")},
r AS (SELECT fyear, pos, neg,
        coalesce(sum(neg) OVER (PARTITION BY fyear ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING), 0) AS below,
        sum(pos) OVER (PARTITION BY fyear ORDER BY p DESC) AS tp,
        sum(neg) OVER (PARTITION BY fyear ORDER BY p DESC) AS fp FROM lv),
a AS (SELECT fyear, sum(pos)::BIGINT AS n_pos,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
      FROM r GROUP BY fyear),
c AS (SELECT fyear, count(*) AS n,
        count(*) FILTER (WHERE (label = 1) = (p >= 0.5)) / count(*) AS accuracy FROM sc GROUP BY fyear)
SELECT c.fyear, c.n, a.n_pos, a.auc, a.ap, c.accuracy FROM c JOIN a USING (fyear)"""
