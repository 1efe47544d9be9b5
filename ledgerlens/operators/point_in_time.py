"""Features and labels as they could be known at the time.

A firm-year is often filed late or revised years later. A model trained on the
final figures has seen revisions that nobody had when the forecast was due. Here
every fiscal year has a cut-off, and a row is built only from filings that were
loaded before it:

* features of year t, and the values of year t-1 they compare with, from filings
  loaded before 1 January of t+2;
* the label of year t, which needs the figures of t+1, from filings loaded before
  1 January of t+3.

So a firm-year is only ever wanted as of two dates: two and three years after its
fiscal year began. One aggregation keeps the best filing of a firm-year for both,
and neighbouring years then meet in the firm's window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import finite_or_null
from ledgerlens.operators.cleaning import ARRIVAL_ORDER, filter_standard, parse_clean_types
from ledgerlens.operators.panel import ENTITY, PERIOD, firm_window
from ledgerlens.operators.ratios import LAGGED_INPUTS, feature_columns, roa
from ledgerlens.sources.filings import AMOUNT_COLUMNS


def year_start(year: Column) -> Column:
    """Midnight UTC on 1 January, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * 86400)


def latest_as_of(rows: DataFrame, key: list[str], cutoffs: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per key with a struct per cut-off: the columns ``keep`` of the row
    that counted as latest among those loaded before it, null if there was none.

    Rows are reduced before the shuffle, so a firm-year with very many revisions
    arrives as a few candidates."""
    order = F.struct(F.col("datadate").isNull(), "datadate", *ARRIVAL_ORDER)
    return rows.groupBy(*key).agg(*[
        F.max_by(F.struct(*keep), F.when(F.col("loaded_at") < cutoff, order)).alias(name)
        for name, cutoff in cutoffs.items()])


def point_in_time_features(filings: DataFrame) -> DataFrame:
    """(gvkey, fyear, target, features...) for every firm-year that was known by
    its cut-off and whose next year was known by the label's cut-off."""
    items = [c for c in AMOUNT_COLUMNS if c in filings.columns]
    early, late = year_start(F.col(PERIOD) + 2), year_start(F.col(PERIOD) + 3)
    rows = filter_standard(filings).filter(F.col(ENTITY).isNotNull() & (F.col("loaded_at") < late))
    typed = parse_clean_types(rows.select(ENTITY, PERIOD, "datadate", *ARRIVAL_ORDER, *items))
    known = latest_as_of(typed, [ENTITY, PERIOD], {"early": early, "late": late}, items)

    # The year before is seen a year later in its life than the year itself, and so
    # is the year that a label starts from; the next year is seen as early as possible.
    w = firm_window()
    follows = F.lag(PERIOD).over(w) == F.col(PERIOD) - 1
    precedes = (F.lead(PERIOD).over(w) == F.col(PERIOD) + 1) & F.lead("early").over(w).isNotNull()
    wide = known.select(
        ENTITY, PERIOD, "early", "late", F.coalesce(follows, F.lit(False)).alias("_has_prev"),
        F.lag("late").over(w).alias("before"), F.when(precedes, F.lead("early").over(w)).alias("after"))
    wide = wide.filter(F.col("early").isNotNull() & F.col("after").isNotNull())
    rises = finite_or_null(roa(lambda c: F.col(f"after.{c}"))) > finite_or_null(roa(lambda c: F.col(f"late.{c}")))
    wide = wide.select(
        ENTITY, PERIOD, "_has_prev", F.when(rises, 1).otherwise(0).alias("target"), "early.*",
        *[F.col(f"before.{c}").alias(f"_prev_{c}") for c in LAGGED_INPUTS if c in items])
    return wide.select(ENTITY, PERIOD, "target", *feature_columns(wide))
