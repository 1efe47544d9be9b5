"""Why values are missing: comparisons of anchors between rows where a
feature is missing and where it is present, Welch tests, null patterns, a
simplified Little's test and per-feature logistic models of missingness.

Every statistic is one grouped aggregation over long-form rows covering all
features at once. Logistic fits run Newton steps for all features together:
each step is one aggregation of gradient and Hessian sums per feature, and
only those small sums reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import chi2_sf, chi2_sf_udf, normal_two_sided, t_two_sided_udf
from ledgerlens.session import ship_library, materialize

SIZE, LABEL = "log_assets", "target"
# Log-odds beyond which a probability is so near 0 or 1 that rounding hides its gradient.
SATURATED = 30.0


def missing_flags_long(df: DataFrame, features: list[str], anchors: list[str]) -> DataFrame:
    """(anchors..., feature, missing) with one row per row and feature."""
    flags = df.select(*[F.col(a).cast("double").alias(a) for a in anchors],
                      *[F.col(f).isNull().alias(f) for f in features])
    return flags.unpivot(anchors, features, "feature", "missing")


def features_with_nulls(df: DataFrame, candidates: list[str]) -> list[str]:
    """Candidates with at least one NULL (one aggregation)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in candidates]).first()
    return [c for c in candidates if row[c] > 0]


def missing_vs_observed(df: DataFrame, features: list[str], size: str = SIZE,
                        label: str = LABEL) -> DataFrame:
    lf = missing_flags_long(df, features, [size, label])
    m = F.col("missing")
    return lf.groupBy("feature").agg(
        F.count_if(~m).alias("n_obs"), F.count_if(m).alias("n_missing"),
        (100.0 * F.count_if(m) / F.count(F.lit(1))).alias("pct_missing"),
        F.avg(F.when(~m, F.col(size))).alias("size_mean_obs"),
        F.avg(F.when(m, F.col(size))).alias("size_mean_miss"),
        F.avg(F.when(~m, F.col(label))).alias("target_mean_obs"),
        F.avg(F.when(m, F.col(label))).alias("target_mean_miss"))


def welch_tests(df: DataFrame, features: list[str], anchors: list[str]) -> DataFrame:
    """Welch t test of each anchor, feature present (group 1) against
    missing (group 2), over rows where the anchor is present."""
    lf = missing_flags_long(df, features, anchors)
    long = lf.select("feature", "missing", F.explode(F.array(*[
        F.struct(F.lit(a).alias("anchor"), F.col(a).alias("v")) for a in anchors])).alias("a"))
    long = long.select("feature", "missing", "a.anchor", "a.v").filter(F.col("v").isNotNull())
    m = F.col("missing")
    agg = long.groupBy("feature", "anchor").agg(
        F.count_if(~m).alias("n1"), F.count_if(m).alias("n2"),
        F.avg(F.when(~m, F.col("v"))).alias("m1"), F.avg(F.when(m, F.col("v"))).alias("m2"),
        F.var_samp(F.when(~m, F.col("v"))).alias("v1"), F.var_samp(F.when(m, F.col("v"))).alias("v2"))
    a = F.col("v1") / F.col("n1")
    b = F.col("v2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)))
    ship_library(df.sparkSession)
    out = agg.select("feature", "anchor", F.col("n1").cast("bigint").alias("n1"),
                     F.col("n2").cast("bigint").alias("n2"), t.alias("t"), dof.alias("df"))
    return out.withColumn("p", t_two_sided_udf(F.col("t"), F.col("df")))


def mechanism_screen(df: DataFrame, features: list[str], size: str = SIZE,
                     alpha: float = 0.001, min_missing: int = 30) -> DataFrame:
    """MCAR or size-related MAR per feature, from a Welch test on size."""
    means = missing_vs_observed(df, features, size).select(
        "feature", "n_missing", "size_mean_obs", "size_mean_miss")
    w = welch_tests(df, features, [size]).select("feature", "t", "p")
    j = means.join(w, "feature", "left")
    verdict = (F.when((F.col("n_missing") < min_missing) | F.col("p").isNull(), "n/a")
               .when(F.col("p") < alpha, "MAR").otherwise("MCAR"))
    direction = F.when(verdict == "MAR", F.when(F.col("size_mean_miss") < F.col("size_mean_obs"),
                                                 "small firms").otherwise("large firms"))
    return j.select("feature", "n_missing", "size_mean_obs", "size_mean_miss", "t", "p",
                    verdict.alias("verdict"), direction.alias("direction"))


def missingness_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct NULL patterns ('1' = NULL) with row counts and the pattern
    rows' mean of each present column."""
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return df.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[F.avg(F.col(c).cast("double")) for c in cols]).alias("means"))


def littles_test(df: DataFrame, cols: list[str], alpha: float = 0.05,
                 min_var: float = 1e-6) -> DataFrame:
    """Simplified Little's chi-square test (available-case means and
    per-column variances, no covariances)."""
    k = len(cols)
    pats = missingness_patterns(df, cols).filter(F.col("pattern") != "1" * k)
    glob = df.agg(F.array(*[F.avg(F.col(c).cast("double")) for c in cols]).alias("gm"),
                  F.array(*[F.var_samp(F.col(c).cast("double")) for c in cols]).alias("gv"))
    # The global row is one aggregate row: broadcast it to the pattern rows
    # instead of shuffling them onto the constant key.
    one = F.lit(1).alias("_one")
    j = pats.select("*", one).join(F.broadcast(glob.select("*", one)), "_one")
    terms = j.select("n_rows", F.posexplode("means").alias("i", "m"), "gm", "gv")
    var = F.col("gv")[F.col("i")]
    var = F.when(var.isNull() | (var == 0), F.lit(min_var)).otherwise(var)
    d = F.col("m") - F.col("gm")[F.col("i")]
    contrib = terms.filter(F.col("m").isNotNull()).select(
        (F.col("n_rows") * d * d / var).alias("c"))
    stat = contrib.agg(F.sum("c").alias("statistic"), F.count(F.lit(1)).alias("cells"))
    ship_library(df.sparkSession)
    out = stat.select("statistic", (F.col("cells") - k).cast("bigint").alias("df"))
    out = out.withColumn("p", chi2_sf_udf(F.col("statistic"), F.col("df").cast("double")))
    return out.select("statistic", "df", "p", (F.col("p") < alpha).alias("reject"))


# ---------------------------------------------------------------------------
# Logistic models of missingness
# ---------------------------------------------------------------------------

def logit_design(df: DataFrame, features: list[str], predictors: list[str]) -> DataFrame:
    """Long rows (feature index, y = missing, predictors) with every
    predictor present, written to the shared folder so that each Newton
    step rereads the small design instead of recomputing its lineage."""
    base = df.select(*[F.col(p).cast("double").alias(p) for p in predictors],
                     *[F.col(f).isNull().cast("double").alias(f"_m{i}")
                       for i, f in enumerate(features)])
    base = base.filter(F.greatest(*[F.col(p).isNull().cast("int") for p in predictors]) == 0) \
        if predictors else base
    long = base.unpivot(predictors, [f"_m{i}" for i in range(len(features))], "fi", "y")
    long = long.select(F.substring("fi", 3, 10).cast("int").alias("fi"), "y", *predictors)
    return materialize(long, "logit-design")


def fit_logits(design: DataFrame, n_keys: int, predictors: list[str], max_iter: int = 40,
               tol: float = 1e-8) -> list[dict]:
    """Maximum-likelihood logistic fits y ~ 1 + predictors, one per feature
    index, by batched Newton steps. Returns per key: beta, se, ll, status, which
    is "failed" when no finite optimum is reached."""
    spark = design.sparkSession
    d = len(predictors) + 1
    xs = [F.lit(1.0)] + [F.col(p) for p in predictors]
    beta = np.zeros((n_keys, d))
    active = np.ones(n_keys, dtype=bool)
    result: list[dict] = [{"status": "failed"} for _ in range(n_keys)]
    for _ in range(max_iter):
        if not active.any():
            break
        rows = [(int(i), *[float(b) for b in beta[i]]) for i in np.where(active)[0]]
        bdf = spark.createDataFrame(rows, "fi int, " + ", ".join(f"b{j} double" for j in range(d)))
        eta = sum(F.col(f"b{j}") * xs[j] for j in range(d))
        mu = 1.0 / (1.0 + F.exp(-eta))
        w = mu * (1.0 - mu)
        r = F.col("y") - mu
        # log-likelihood in a form stable for large |eta|
        ll = F.col("y") * eta - F.greatest(eta, F.lit(0.0)) - F.log1p(F.exp(-F.abs(eta)))
        aggs = [F.sum(ll).alias("ll"), F.max(F.abs(eta)).alias("reach")]
        aggs += [F.sum(r * xs[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.sum(w * xs[a] * xs[b]).alias(f"h{a}{b}") for a in range(d) for b in range(a, d)]
        sums = design.join(F.broadcast(bdf), "fi").groupBy("fi").agg(*aggs).collect()
        for s in sums:
            i = s["fi"]
            g = np.array([s[f"g{j}"] for j in range(d)])
            h = np.zeros((d, d))
            for a in range(d):
                for b in range(a, d):
                    h[a, b] = h[b, a] = s[f"h{a}{b}"]
            cur_ll = s["ll"]
            try:
                cov = np.linalg.inv(h)
                step = cov @ g
            except np.linalg.LinAlgError:
                active[i] = False
                result[i] = {"status": "failed"}
                continue
            # With separated rows the likelihood levels off while the
            # coefficients keep growing, so only the step size counts.
            if np.all(np.abs(step) <= tol * (1.0 + np.abs(beta[i]))) and np.all(np.isfinite(beta[i])):
                active[i] = False
                if s["reach"] > SATURATED:  # separated rows whose gradient was rounded away
                    continue
                se = np.sqrt(np.maximum(np.diag(cov), 0.0))
                result[i] = {"status": "ok", "beta": beta[i].copy(), "se": se, "ll": cur_ll}
                continue
            beta[i] = beta[i] + step
            if not np.all(np.isfinite(beta[i])) or np.max(np.abs(beta[i])) > 1e4:
                active[i] = False
                result[i] = {"status": "failed"}
    return result


def null_loglik(n1: int, n: int) -> float:
    """Log-likelihood of the intercept-only logistic model."""
    if n == 0 or n1 == 0 or n1 == n:
        return 0.0
    p = n1 / n
    return n1 * math.log(p) + (n - n1) * math.log(1.0 - p)


def _missing_counts(design: DataFrame) -> dict[int, tuple[int, int]]:
    rows = design.groupBy("fi").agg(F.sum("y").alias("n1"), F.count(F.lit(1)).alias("n")).collect()
    return {r["fi"]: (int(r["n1"]), int(r["n"])) for r in rows}


def missingness_logit(df: DataFrame, features: list[str], size: str = SIZE, label: str = LABEL,
                      min_missing: int = 30, alpha: float = 0.05) -> DataFrame:
    """Per feature: P(missing) = logistic(b0 + b_size size + b_target target)
    with Wald p-values, the likelihood-ratio p against the intercept-only
    model (2 degrees of freedom) and McFadden's pseudo R-squared."""
    spark = df.sparkSession
    n_missing = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    fit_feats = [f for f in features if n_missing[f] >= min_missing]
    fits, counts = {}, {}
    if fit_feats:
        design = logit_design(df, fit_feats, [size, label])
        counts = _missing_counts(design)
        fits = dict(enumerate(fit_logits(design, len(fit_feats), [size, label])))
    rows = []
    for f in features:
        base = {"feature": f, "n_missing": int(n_missing[f])}
        if f not in fit_feats:
            rows.append({**base, "status": "skipped"})
            continue
        i = fit_feats.index(f)
        fit = fits[i]
        n1, n = counts.get(i, (0, 0))
        if fit["status"] != "ok" or n1 in (0, n):
            rows.append({**base, "status": "failed"})
            continue
        b, se, ll = fit["beta"], fit["se"], fit["ll"]
        ll0 = null_loglik(n1, n)
        p_size = normal_two_sided(b[1] / se[1]) if se[1] > 0 else None
        p_target = normal_two_sided(b[2] / se[2]) if se[2] > 0 else None
        lr_p = chi2_sf(max(2.0 * (ll - ll0), 0.0), 2)
        preds = [nm for nm, p in (("size", p_size), ("target", p_target))
                 if p is not None and p < alpha]
        rows.append({**base, "status": "ok", "b0": b[0], "b_size": b[1], "b_target": b[2],
                     "p_size": p_size, "p_target": p_target, "lr_p": lr_p,
                     "pseudo_r2": 1.0 - ll / ll0 if ll0 != 0 else None,
                     "verdict": "MAR" if lr_p < alpha else "MCAR",
                     "predictors": ",".join(preds)})
    schema = ("feature string, n_missing bigint, status string, b0 double, b_size double, "
              "b_target double, p_size double, p_target double, lr_p double, pseudo_r2 double, "
              "verdict string, predictors string")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(_num(r.get(c)) for c in cols) for r in rows], schema)


def _num(v):
    if isinstance(v, (np.floating, np.integer)):
        v = v.item()
    if isinstance(v, float) and not math.isfinite(v):
        return None
    return v


def nested_mechanism_report(df: DataFrame, features: list[str], size: str = SIZE,
                            label: str = LABEL, min_missing: int = 30,
                            alpha: float = 0.05) -> DataFrame:
    """Size-only and size-plus-label logits of missingness per feature, a
    nested likelihood-ratio test for the label, and a verdict."""
    spark = df.sparkSession
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    total = stats["_n"]
    fit_feats = [f for f in features if stats[f] >= min_missing]
    small, full, counts = {}, {}, {}
    if fit_feats:
        design = logit_design(df, fit_feats, [size, label])
        counts = _missing_counts(design)
        # The two model families are independent job streams: run them together.
        with ThreadPoolExecutor(max_workers=2) as pool:
            f_small = pool.submit(fit_logits, design, len(fit_feats), [size])
            f_full = pool.submit(fit_logits, design, len(fit_feats), [size, label])
            small, full = dict(enumerate(f_small.result())), dict(enumerate(f_full.result()))
    rows = []
    for f in features:
        nm = int(stats[f])
        base = {"feature": f, "n_missing": nm, "pct_missing": 100.0 * nm / total if total else None}
        if f not in fit_feats:
            rows.append({**base, "status": "skipped"})
            continue
        i = fit_feats.index(f)
        n1, n = counts.get(i, (0, 0))
        fs, ff = small[i], full[i]
        if fs["status"] != "ok" or ff["status"] != "ok" or n1 in (0, n):
            rows.append({**base, "status": "failed"})
            continue
        ll0 = null_loglik(n1, n)
        size_p = normal_two_sided(fs["beta"][1] / fs["se"][1]) if fs["se"][1] > 0 else None
        target_p = chi2_sf(max(2.0 * (ff["ll"] - fs["ll"]), 0.0), 1)
        s_sig = size_p is not None and size_p < alpha
        t_sig = target_p < alpha
        verdict = ("MAR (Size, Tgt)" if s_sig and t_sig else "MAR (Size)" if s_sig
                   else "MAR (Tgt)" if t_sig else "MCAR")
        rows.append({**base, "status": "ok", "size_coef": fs["beta"][1], "size_p": size_p,
                     "target_coef": ff["beta"][2], "target_p": target_p,
                     "pseudo_r2": 1.0 - ff["ll"] / ll0 if ll0 != 0 else None, "verdict": verdict})
    schema = ("feature string, n_missing bigint, pct_missing double, status string, "
              "size_coef double, size_p double, target_coef double, target_p double, "
              "pseudo_r2 double, verdict string")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(_num(r.get(c)) for c in cols) for r in rows], schema)
