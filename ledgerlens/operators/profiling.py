"""Column profiles and data-quality summaries.

Profiles are computed in long form: the columns are unpivoted into
(column, value) rows and aggregated with one ``groupBy("column")``, so one
job covers every column and the number of jobs never grows with the width
of the table. Moments use partial aggregation. Exact percentiles select
order statistics from range-split running counts (``running``), so no
column's values meet in one task; the ``approx=True`` forms use fixed-size
sketches instead and need one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.running import exact_quantiles

# Relative rank error of approximate quantiles: 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10000

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def long_form(df: DataFrame, cols: list[str], ids: list[str] | None = None,
              name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) into (ids..., name, value); NULLs kept."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(ids, cols, name, value)


def _with_quantiles(stats: DataFrame, lf: DataFrame, name: str, qs: list[float],
                    labels: list[str]) -> DataFrame:
    """Join exact quantiles of ``lf``'s values per ``name`` onto ``stats``."""
    qt = exact_quantiles(lf, [name], "value", qs)
    wide = qt.groupBy(name).agg(*[F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(lab)
                                  for i, lab in enumerate(labels)])
    return stats.join(wide, name, "left")


def column_profile(df: DataFrame, cols: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Per column: median, mean, sample std, missing count and percent."""
    cols = numeric_columns(df) if cols is None else cols
    v = F.col("value")
    lf = long_form(df, cols)
    aggs = [F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.count_if(v.isNull()).alias("n_missing"),
            (100.0 * F.count_if(v.isNull()) / F.count(F.lit(1))).alias("pct_missing")]
    if approx:
        stats = lf.groupBy("column").agg(
            F.percentile_approx(v, 0.5, APPROX_ACCURACY).alias("median"), *aggs)
    else:
        stats = _with_quantiles(lf.groupBy("column").agg(*aggs), lf, "column", [0.5], ["median"])
    return stats.select("column", "median", "mean", "std", "n_missing", "pct_missing")


def describe(df: DataFrame, cols: list[str], name: str = "feature") -> DataFrame:
    """Count, mean, sample std, min and max of each column."""
    v = F.col("value")
    return (long_form(df, cols, name=name).groupBy(name).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")))


def tail_summary(df: DataFrame, cols: list[str], q: float = 0.99, approx: bool = False,
                 name: str = "feature") -> DataFrame:
    """Non-missing count, missing count, mean, sample std and a tail quantile."""
    v = F.col("value")
    lf = long_form(df, cols, name=name)
    aggs = [F.count(v).alias("n"), F.count_if(v.isNull()).alias("n_missing"),
            F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")]
    if approx:
        stats = lf.groupBy(name).agg(*aggs, F.percentile_approx(v, q, APPROX_ACCURACY).alias("p99"))
    else:
        stats = _with_quantiles(lf.groupBy(name).agg(*aggs), lf, name, [q], ["p99"])
    return stats.select(name, "n", "n_missing", "mean", "std", "p99")


# Percentiles of the detailed summary.
DETAIL_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def detailed_summary(df: DataFrame, cols: list[str], digits: int = 3,
                     approx: bool = False, name: str = "feature") -> DataFrame:
    """Moments, seven percentiles and bias-corrected skewness and excess
    kurtosis, rounded half-to-even."""
    v = F.col("value")
    labels = ["p1", "p5", "p25", "p50", "p75", "p95", "p99"]
    lf = long_form(df, cols, name=name)
    aggs = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
            F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2"),
            F.stddev_pop(v).alias("sd_pop")]
    if approx:
        p = F.percentile_approx(v, DETAIL_PERCENTILES, APPROX_ACCURACY)
        agg = lf.groupBy(name).agg(*aggs, *[p[i].alias(lab) for i, lab in enumerate(labels)])
    else:
        agg = _with_quantiles(lf.groupBy(name).agg(*aggs), lf, name, DETAIL_PERCENTILES, labels)
    n = F.col("count").cast("double")
    flat = F.col("sd_pop") == 0
    skew = (F.when(n < 3, None).when(flat, 0.0)
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, None).when(flat, 0.0)
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))

    def r(c: Column) -> Column:
        return F.bround(c, digits)

    return agg.select(
        name, "count", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"), *[r(F.col(lab)).alias(lab) for lab in labels],
        r(F.col("max")).alias("max"), r(skew).alias("skew"), r(kurt).alias("kurt"))


# Bins of the drift report, and the least share that a bin counts with.
DRIFT_BINS, LEAST_SHARE = 10, 0.0001


def feature_drift(df: DataFrame, cols: list[str], baseline: list[int], later: list[int],
                  period: str = "fyear") -> DataFrame:
    """How far each column's distribution in every later period has moved from the
    baseline periods: the population stability index over ten bins that hold equal
    shares of the baseline's values, and one for missing values. It is null for a
    column without baseline values.

    The baseline's bounds and shares alone are carried over to the other periods, so
    a period's figures don't depend on the rest."""
    lf = long_form(df.filter(F.col(period).isin(baseline + later)), cols, ids=[period], name="feature")
    base = F.col(period).isin(baseline)
    steps = [k / DRIFT_BINS for k in range(1, DRIFT_BINS)]
    bounds = exact_quantiles(lf.filter(base), ["feature"], "value", steps, interpolate=False).groupBy("feature").agg(
        F.collect_list("quantile").alias("bounds"))
    held = F.size(F.filter("bounds", lambda b: b < F.col("value")))
    binned = lf.join(F.broadcast(bounds), "feature", "left").select(
        "feature", F.when(~base, F.col(period)).alias(period),
        F.when(F.col("value").isNull(), DRIFT_BINS).otherwise(F.coalesce(held, F.lit(0))).alias("bin"))
    counted = binned.groupBy("feature", period).agg(
        F.count("*").alias("n_rows"), F.array(*[F.count_if(F.col("bin") == k) for k in range(DRIFT_BINS + 1)]).alias("n"))
    old = counted.filter(F.col(period).isNull()).select("feature", F.col("n").alias("b"), F.col("n_rows").alias("of"))
    missing, rows = F.get("n", F.lit(DRIFT_BINS)), F.col("n_rows")
    before = F.get("b", F.lit(DRIFT_BINS))

    def moved(b: Column, c: Column) -> Column:
        b, c = F.greatest(b / F.col("of"), F.lit(LEAST_SHARE)), F.greatest(c / rows, F.lit(LEAST_SHARE))
        return (c - b) * F.log(c / b)

    psi = F.aggregate(F.zip_with("b", "n", moved), F.lit(0.0), lambda a, x: a + x)
    return counted.filter(F.col(period).isNotNull()).join(F.broadcast(old), "feature", "left").select(
        "feature", period, "n_rows", (100.0 * missing / rows).alias("pct_missing"),
        (100.0 * before / F.col("of")).alias("baseline_pct_missing"),
        F.when(before < F.col("of"), psi).alias("psi"))


def missing_share_ranking(df: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Every column's NULL count and share, ranked by share descending."""
    flags = df.select(*[F.col(c).isNull().alias(c) for c in df.columns])
    per = (flags.unpivot([], df.columns, "column", "missing").groupBy("column").agg(
        F.count_if("missing").alias("n_missing"),
        (100.0 * F.count_if("missing") / F.count(F.lit(1))).alias("pct_missing")))
    # One row per column of the schema: ranking them is a small final step.
    w = Window.orderBy(F.desc("pct_missing"), F.asc("column"))
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "column", "n_missing",
                      "pct_missing", (F.col("pct_missing") > threshold).alias("over_90"))


def missing_share_by_period(df: DataFrame, cols: list[str], period: str = "fyear",
                            name: str = "feature") -> DataFrame:
    flags = df.select(period, *[F.col(c).isNull().alias(c) for c in cols])
    return (flags.unpivot([period], cols, name, "missing").groupBy(period, name).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("missing").alias("n_missing"))
        .withColumn("pct_missing", 100.0 * F.col("n_missing") / F.col("n_rows")))


def class_balance(df: DataFrame, label: str = "target") -> DataFrame:
    """Rows and share of rows per label value."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select(label, "n_rows", (F.col("n_rows") / total).alias("share"))


def named_summary(df: DataFrame, names: list[str]) -> DataFrame:
    """n, mean, sample std, median and NULL count per named column; a name
    the table lacks still gets a row of NULL statistics."""
    spark = df.sparkSession
    present = [c for c in names if c in df.columns]
    v = F.col("value")
    lf = long_form(df, present, name="variable")
    stats = _with_quantiles(lf.groupBy("variable").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.count_if(v.isNull()).alias("n_missing")), lf, "variable", [0.5], ["median"])
    wanted = spark.createDataFrame([(c,) for c in names], "variable string")
    return wanted.join(stats, "variable", "left").select(
        "variable", "n", "mean", "std", "median", "n_missing")


def attach_labels(profile: DataFrame, labels: DataFrame, column: str = "column") -> DataFrame:
    """Left-join descriptions onto a per-column result by exact code."""
    lab = labels.select(F.col("code").alias(column), "label")
    return profile.join(lab, column, "left")
