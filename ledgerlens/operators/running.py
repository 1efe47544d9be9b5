"""Running sums over ordered values, and exact quantiles built on them,
without gathering a group's values in one task.

Values are first reduced to distinct levels with counts. Each group's levels
are split into ranges at approximate quantiles of that group (a fixed-size
sketch per group), so every range holds a similar share of the group's
levels whatever their scale. Sums run within each range; range offsets come
from a small table of range totals (groups x ranges rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Ranges per group.
N_RANGES = 128


def with_group_key(levels: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return levels, list(groups)
    return levels.withColumn("_all", F.lit(1)), ["_all"]


def ranged_levels(levels: DataFrame, key: list[str], n_ranges: int = N_RANGES) -> DataFrame:
    """Add ``_r``, the index of the level's range within its group; ranges
    are ordered like the levels' value ``s``."""
    qs = [i / n_ranges for i in range(1, n_ranges)]
    splits = levels.groupBy(*key).agg(
        F.percentile_approx("s", qs, 10 * n_ranges).alias("_splits"))
    joined = levels.join(splits, key, "inner")
    return joined.withColumn(
        "_r", F.size(F.filter("_splits", lambda x: x <= F.col("s")))).drop("_splits")


def running_sums(levels: DataFrame, key: list[str], cols: list[str], descending: bool,
                 n_ranges: int = N_RANGES) -> tuple[DataFrame, DataFrame]:
    """(levels with ``_r`` and ``<c>_before``, range table with ``_o_<c>``
    (sum before the range) and ``_t_<c>`` (sum within it)). ``<c>_before`` is
    the sum of ``c`` over the group's levels strictly before each level."""
    ranged = ranged_levels(levels, key, n_ranges)
    order = F.desc("_r") if descending else F.asc("_r")
    totals = ranged.groupBy(*key, "_r").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    prior = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, "_r", *[F.col(f"_t_{c}") for c in cols],
                            *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}")
                              for c in cols])
    s_order = F.desc("s") if descending else F.asc("s")
    within = Window.partitionBy(*key, "_r").orderBy(s_order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_w_{c}")
                                 for c in cols])
    joined = local.join(offsets.select(*key, "_r", *[f"_o_{c}" for c in cols]), [*key, "_r"])
    out = joined.select(*levels.columns, "_r",
                        *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{c}_before") for c in cols])
    return out, offsets


# The first narrowing step puts a range of this share of the values around each
# quantile, later ones deal what is left into even ranges. At most so many distinct
# values are put in order.
NEAR = 0.002
EVEN_RANGES = 32
ORDERED_LEVELS = 100_000


def _narrow(values: DataFrame, targets: DataFrame, groups: list[str], of: str | None, sets: DataFrame | None,
            steps: list[float]) -> tuple[DataFrame, DataFrame]:
    """One narrowing step. ``values`` (groups..., part, s, cnt) are dealt into ranges
    within each part, split at about the quantiles ``steps``; what is kept are the
    ranges that hold a target. ``targets`` (groups..., set, part, idx, ...) then count
    from the start of their range."""
    marks = values.groupBy(*groups, "part").agg(F.percentile_approx("s", steps, round(2 / NEAR)).alias("marks"))
    marks = materialize(marks, "marks")
    dealt = values.join(marks, [*groups, "part"]).withColumn(
        "range", F.size(F.filter("marks", lambda x: x <= F.col("s")))).drop("marks")
    counts = dealt.groupBy(*groups, *[of] * bool(of), "part", "range").agg(F.sum("cnt").alias("n"))
    if of:
        counts = counts.join(sets, of).groupBy(*groups, "set", "part", "range").agg(F.sum("n").alias("n"))
    else:
        counts = counts.withColumn("set", F.lit(""))
    before = Window.partitionBy(*groups, "set", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    hit = (F.col("start") <= F.col("idx")) & (F.col("idx") < F.col("start") + F.col("n"))
    held = materialize(targets.join(ranges, [*groups, "set", "part"]).filter(hit), "held").withColumn(
        "idx", F.col("idx") - F.col("start"))
    part = F.concat_ws(".", "part", F.col("range").cast("string"))
    wanted = held.select(*groups, "part", "range").distinct()
    kept = dealt.join(wanted, [*groups, "part", "range"], "left_semi").withColumn("part", part).drop("range")
    return kept, held.withColumn("part", part).drop("range", "start", "n")


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: list[float], of: str | None = None,
                    sets: DataFrame | None = None, interpolate: bool = True,
                    ordered_levels: int = ORDERED_LEVELS) -> DataFrame:
    """(groups..., ``qi``, ``quantile``): for each group and q in ``qs``, the
    linear interpolation between order statistics at position q(n - 1) of
    the group's n non-NULL values or, without ``interpolate``, the value at place
    ceil(q n), counted from 1. Groups without values give no rows.

    With ``sets`` (``of``, set), rows whose column ``of`` belongs to a set count in
    it, and there is a quantile per group and set. Sets may overlap: rows are counted
    once by ``of``, and only the counts are added up per set.

    The order statistics are found by narrowing: values are counted in ranges, and
    only the range that holds a wanted position is looked at further, until so few
    distinct values are left that they can be put in order. Every step reads what the
    last one kept."""
    keep = [of] if of else []
    values = df.filter(F.col(value).isNotNull()).select(
        *groups, *keep, F.lit("").alias("part"), F.col(value).alias("s"), F.lit(1).alias("cnt"))
    sizes = values.groupBy(*groups, *keep).agg(F.count("*").alias("n"))
    if of:
        sizes = sizes.join(sets, of).groupBy(*groups, "set").agg(F.sum("n").alias("n"))
    else:
        sizes = sizes.withColumn("set", F.lit(""))
    # In decimals, as 0.3 * 10 must not exceed 3.
    place = F.ceil(F.col("q").cast("decimal(18,12)") * F.col("n")) - 1
    at = F.col("q") * (F.col("n") - 1) if interpolate else F.greatest(place, F.lit(0)).cast("double")
    ends = F.array(F.struct(F.lit(0).alias("hi"), F.floor("at").alias("idx")),
                   F.struct(F.lit(1).alias("hi"), F.least(F.floor("at") + 1, F.col("n") - 1).alias("idx")))
    targets = sizes.select("*", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("qi", "q")).withColumn(
        "at", at).select(*groups, "set", F.lit("").alias("part"), "qi", (F.col("at") - F.floor("at")).alias("frac"),
                         F.explode(ends).alias("end")).select("*", "end.*").drop("end")
    steps = sorted({min(max(q + side, 0.0), 1.0) for q in qs for side in (-NEAR, NEAR)})
    while True:
        values, targets = _narrow(values, targets, groups, of, sets, steps)
        steps = [i / EVEN_RANGES for i in range(1, EVEN_RANGES)]
        # Equal values are one level from here on, however many they are.
        values = materialize(values.groupBy(*groups, *keep, "part", "s").agg(F.sum("cnt").alias("cnt")), "levels")
        largest = values.groupBy(*groups, "part").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= ordered_levels:
            break
    if of:
        values = values.join(sets, of).groupBy(*groups, "set", "part", "s").agg(F.sum("cnt").alias("cnt"))
    else:
        values = values.withColumn("set", F.lit(""))
    before = Window.partitionBy(*groups, "set", "part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    levels = values.withColumn("start", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
    hits = targets.join(levels, [*groups, "set", "part"]).filter(
        (F.col("start") <= F.col("idx")) & (F.col("idx") < F.col("start") + F.col("cnt")))
    pair = hits.groupBy(*groups, "set", "qi").agg(
        F.max(F.when(F.col("hi") == 0, F.col("s"))).alias("lo_v"),
        F.max(F.when(F.col("hi") == 1, F.col("s"))).alias("hi_v"),
        F.first("frac").alias("frac"))
    lo, hi, frac = F.col("lo_v"), F.col("hi_v"), F.col("frac")
    inf = F.lit(float("inf"))
    finite = (F.abs(lo) != inf) & (F.abs(hi) != inf)
    # Finite ends: lo + f (hi - lo); an infinite end: the weighted form, so
    # that a step from -inf to a finite value stays -inf.
    q = (F.when((frac == 0) | (lo == hi), lo)
         .when(finite, lo + frac * (hi - lo))
         .otherwise((1 - frac) * lo + frac * hi))
    return pair.select(*groups, *["set"] * bool(of), "qi", q.alias("quantile"))
