"""Time-series operators over a firm-by-year panel.

All of them share one window, partitioned by firm and ordered by year, so a
whole chain of lags and leads costs one shuffle and one sort. A firm's rows
are bounded by the number of years it reports, so no window partition grows
with the table.

"Previous year" is gap-aware: the previous row counts only when it is
exactly year t-1. Rows with a NULL firm or year never get or give a lag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import finite_or_null, safe_div

ENTITY = "gvkey"
PERIOD = "fyear"

# Items whose previous-row values feed the dynamic features.
LAG_ITEMS = ["at", "act", "lct", "invt", "rect", "ap", "ppent", "lt", "seq",
             "niadj", "oancf", "capx", "dltt", "dlc", "oibdp", "ebit"]

# Balance-sheet items with two-year average balances.
AVERAGE_ITEMS = ["at", "act", "lct", "invt", "rect", "ap", "ppent", "seq", "lt"]


def firm_window(entity: str = ENTITY, period: str = PERIOD) -> Window:
    return Window.partitionBy(entity).orderBy(F.col(period).asc_nulls_last())


def has_key(entity: str = ENTITY, period: str = PERIOD) -> Column:
    return F.col(entity).isNotNull() & F.col(period).isNotNull()


def previous_is_last_year(entity: str = ENTITY, period: str = PERIOD) -> Column:
    """True when the firm's previous row is exactly the previous year."""
    w = firm_window(entity, period)
    return F.coalesce(has_key(entity, period)
                      & (F.lag(period).over(w) == F.col(period) - 1), F.lit(False))


def next_is_next_year(entity: str = ENTITY, period: str = PERIOD) -> Column:
    w = firm_window(entity, period)
    return F.coalesce(has_key(entity, period)
                      & (F.lead(period).over(w) == F.col(period) + 1), F.lit(False))


def add_neighbours(df: DataFrame, prev_cols: list[str], next_cols: list[str] | None = None,
                   entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Add ``_has_prev`` / ``_prev_<c>`` (the firm's row for year t-1) and
    ``_has_next`` / ``_next_<c>`` (year t+1), each lag or lead computed once
    over the shared firm window."""
    w = firm_window(entity, period)
    next_cols = next_cols or []
    add = [previous_is_last_year(entity, period).alias("_has_prev")]
    add += [F.lag(c).over(w).alias(f"_prev_{c}") for c in prev_cols]
    if next_cols:
        add.append(next_is_next_year(entity, period).alias("_has_next"))
        add += [F.lead(c).over(w).alias(f"_next_{c}") for c in next_cols]
    return df.select("*", *add)


def prev_accessor(cols) -> Callable[[str], Column]:
    """c -> value of c in the firm's row for year t-1 (else NULL); reads the
    columns added by ``add_neighbours``."""
    have = set(cols)
    return lambda c: (F.when(F.col("_has_prev"), F.col(f"_prev_{c}")) if c in have
                      else F.lit(None).cast("double"))


def next_accessor(cols) -> Callable[[str], Column]:
    have = set(cols)
    return lambda c: (F.when(F.col("_has_next"), F.col(f"_next_{c}")) if c in have
                      else F.lit(None).cast("double"))


def drop_neighbours(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_prev_", "_next_"))
                     or c in ("_has_prev", "_has_next")])


def raw_previous_row_lags(panel: DataFrame, items=LAG_ITEMS, entity: str = ENTITY,
                          period: str = PERIOD) -> DataFrame:
    """Previous-row values of ``items`` regardless of gaps, and the previous
    row's year."""
    w = firm_window(entity, period)
    keyed = has_key(entity, period)
    present = [c for c in items if c in panel.columns]
    return panel.select(
        entity, period,
        F.when(keyed, F.lag(period).over(w)).alias(f"{period}_lag1"),
        *[F.when(keyed, F.lag(c).over(w)).alias(f"{c}_lag1") for c in present])


def two_year_average(x: str, prev: Callable[[str], Column]) -> Column:
    """(x + x[t-1]) / 2; NULL when either is NULL or the year before is absent."""
    return (F.col(x) + prev(x)) / 2.0


def two_year_averages(panel: DataFrame, items=AVERAGE_ITEMS, entity: str = ENTITY,
                      period: str = PERIOD) -> DataFrame:
    present = [c for c in items if c in panel.columns]
    wide = add_neighbours(panel.select(entity, period, *present), present, None, entity, period)
    prev = prev_accessor(present)
    return wide.select(entity, period,
                       *[finite_or_null(two_year_average(c, prev)).alias(f"avg_{c}")
                         for c in present])


def roa_expr(c: Callable[[str], Column] = F.col) -> Column:
    return safe_div(c("niadj"), c("at"))


def label_next_increase(panel: DataFrame, metric: Callable[[Callable[[str], Column]], Column] = roa_expr,
                        entity: str = ENTITY, period: str = PERIOD, label: str = "target",
                        inputs: tuple[str, ...] = ("niadj", "at")) -> DataFrame:
    """Keep rows whose firm has a row for year t+1 and label them 1 when the
    metric strictly rises, else 0 (ties and undefined values give 0)."""
    present = [c for c in inputs if c in panel.columns]
    wide = panel if "_has_next" in panel.columns else add_neighbours(
        panel, [], present, entity, period)
    nxt = next_accessor(present)
    cur = finite_or_null(metric(F.col))
    up = finite_or_null(metric(nxt))
    out = (wide.filter(F.col("_has_next"))
           .withColumn(label, F.when(up > cur, 1).otherwise(0).cast("int")))
    return drop_neighbours(out)


def next_roa_label(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    return (label_next_increase(panel.withColumn("roa", finite_or_null(roa_expr())),
                                entity=entity, period=period)
            .select(entity, period, "roa", "target"))


def label_attrition_by_year(panel: DataFrame, entity: str = ENTITY,
                            period: str = PERIOD) -> DataFrame:
    """Per year: clean rows, labelled rows and the reason the others drop."""
    w = firm_window(entity, period)
    keyed = has_key(entity, period)
    labelled = next_is_next_year(entity, period)
    has_later = F.coalesce(F.lead(period).over(w).isNotNull(), F.lit(False))
    flags = panel.select(
        period,
        labelled.alias("lab"),
        (~keyed).alias("nokey"),
        (keyed & ~has_later).alias("last"),
        (keyed & has_later & ~labelled).alias("gap"))
    return flags.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if("lab").alias("n_labelled"),
        F.count_if("nokey").alias("dropped_null_key"),
        F.count_if("last").alias("dropped_last"),
        F.count_if("gap").alias("dropped_gap"))


def panel_gap_report(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Per firm: year span, distinct years, interior gaps and contiguous
    spells. Spell starts come from one lag over the firm window."""
    keyed = panel.filter(has_key(entity, period)).select(entity, period).distinct()
    w = Window.partitionBy(entity).orderBy(period)
    starts = keyed.select(entity, period, F.coalesce(
        F.lag(period).over(w) != F.col(period) - 1, F.lit(True)).alias("start"))
    agg = starts.groupBy(entity).agg(
        F.min(period).alias("first_year"), F.max(period).alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.count_if("start").cast("int").alias("n_spells"))
    return agg.select(entity, "first_year", "last_year", "n_years",
                      (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years"))
                      .cast("int").alias("n_gaps"), "n_spells")
