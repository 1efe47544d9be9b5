"""The ratio catalogue and the labelled feature table.

Each feature is one Column expression built from an accessor ``c`` (the
row's own values) and ``p`` (the firm's values for year t-1, NULL after a
gap). Building a feature from ``p`` instead of ``c`` gives its lagged value,
so lags of ratios need no extra pass. All features of a table are emitted
in one ``select`` over one window specification: one shuffle by firm.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalar import coalesce_zero, finite_or_null, safe_div, safe_log
from ledgerlens.operators.panel import (
    ENTITY,
    PERIOD,
    add_neighbours,
    label_next_increase,
    prev_accessor,
)

Accessor = Callable[[str], Column]

# Feature group names, in output order.
LIQUIDITY = "Liquidity_&_CashFlow"
LEVERAGE = "Leverage_&_CapitalStructure"
PROFITABILITY = "Profitability_&_Returns"
EFFICIENCY = "Efficiency_/_Activity"
DYNAMICS = "FirmCharacteristics_&_Dynamics"
GROUPS = [LIQUIDITY, LEVERAGE, PROFITABILITY, EFFICIENCY, DYNAMICS]


@dataclass(frozen=True)
class Feature:
    name: str
    group: str
    inputs: tuple[str, ...]
    build: Callable[[Accessor, Accessor], Column]


def debt(c: Accessor) -> Column:
    """Total debt: long plus short debt, a missing part counting as 0."""
    return coalesce_zero(c("dltt")) + coalesce_zero(c("dlc"))


def fcf(c: Accessor) -> Column:
    """Free cash flow: operating cash flow less capital expenditure."""
    return c("oancf") - c("capx")


def current_ratio(c: Accessor) -> Column:
    return safe_div(c("act"), c("lct"))


def debt_to_assets(c: Accessor) -> Column:
    return safe_div(debt(c), c("at"))


def roa(c: Accessor) -> Column:
    return safe_div(c("niadj"), c("at"))


def _avg2(x: str, c: Accessor, p: Accessor) -> Column:
    return (c(x) + p(x)) / 2.0


def _growth(x: str, c: Accessor, p: Accessor) -> Column:
    return safe_div(c(x) - p(x), p(x))


def _f(name, group, inputs, build):
    return Feature(name, group, tuple(inputs), build)


CATALOGUE: list[Feature] = [
    # Liquidity and cash flow
    _f("current_ratio", LIQUIDITY, ["act", "lct"], lambda c, p: current_ratio(c)),
    _f("quick_ratio", LIQUIDITY, ["act", "invt", "lct"],
       lambda c, p: safe_div(c("act") - c("invt"), c("lct"))),
    _f("cash_ratio", LIQUIDITY, ["che", "lct"], lambda c, p: safe_div(c("che"), c("lct"))),
    _f("working_cap_to_assets", LIQUIDITY, ["act", "lct", "at"],
       lambda c, p: safe_div(c("act") - c("lct"), c("at"))),
    _f("cfo_to_current_liab", LIQUIDITY, ["oancf", "lct"],
       lambda c, p: safe_div(c("oancf"), c("lct"))),
    _f("cfo_to_total_liab", LIQUIDITY, ["oancf", "lt"],
       lambda c, p: safe_div(c("oancf"), c("lt"))),
    _f("cfo_to_total_debt", LIQUIDITY, ["oancf"], lambda c, p: safe_div(c("oancf"), debt(c))),
    _f("cfo_to_assets", LIQUIDITY, ["oancf", "at"], lambda c, p: safe_div(c("oancf"), c("at"))),
    _f("fcf_to_assets", LIQUIDITY, ["at"], lambda c, p: safe_div(fcf(c), c("at"))),
    _f("fcf_to_debt", LIQUIDITY, [], lambda c, p: safe_div(fcf(c), debt(c))),
    # Leverage and capital structure
    _f("debt_to_assets", LEVERAGE, ["at"], lambda c, p: debt_to_assets(c)),
    _f("debt_to_equity", LEVERAGE, ["lt", "seq"], lambda c, p: safe_div(c("lt"), c("seq"))),
    _f("total_liab_to_assets", LEVERAGE, ["lt", "at"], lambda c, p: safe_div(c("lt"), c("at"))),
    _f("equity_to_assets", LEVERAGE, ["seq", "at"], lambda c, p: safe_div(c("seq"), c("at"))),
    _f("equity_to_liab", LEVERAGE, ["seq", "lt"], lambda c, p: safe_div(c("seq"), c("lt"))),
    _f("lt_debt_to_assets", LEVERAGE, ["dltt", "at"],
       lambda c, p: safe_div(coalesce_zero(c("dltt")), c("at"))),
    _f("st_debt_to_assets", LEVERAGE, ["dlc", "at"],
       lambda c, p: safe_div(coalesce_zero(c("dlc")), c("at"))),
    _f("current_liab_to_assets", LEVERAGE, ["lct", "at"],
       lambda c, p: safe_div(c("lct"), c("at"))),
    _f("interest_coverage_ebit", LEVERAGE, ["ebit", "xint"],
       lambda c, p: safe_div(c("ebit"), c("xint"))),
    _f("interest_coverage_ebitda", LEVERAGE, ["oibdp", "xint"],
       lambda c, p: safe_div(c("oibdp"), c("xint"))),
    _f("fixed_assets_to_lt_debt", LEVERAGE, ["ppent", "dltt"],
       lambda c, p: safe_div(c("ppent"), c("dltt"))),
    # Profitability and returns
    _f("roa", PROFITABILITY, ["niadj", "at"], lambda c, p: roa(c)),
    _f("roa_avg_assets", PROFITABILITY, ["niadj", "at"],
       lambda c, p: safe_div(c("niadj"), _avg2("at", c, p))),
    _f("roe", PROFITABILITY, ["niadj", "seq"], lambda c, p: safe_div(c("niadj"), c("seq"))),
    _f("roe_avg_equity", PROFITABILITY, ["niadj", "seq"],
       lambda c, p: safe_div(c("niadj"), _avg2("seq", c, p))),
    _f("roic_proxy", PROFITABILITY, ["ebit", "at", "lct"],
       lambda c, p: safe_div(c("ebit"), c("at") - c("lct"))),
    _f("return_on_fixed_assets", PROFITABILITY, ["niadj", "ppent"],
       lambda c, p: safe_div(c("niadj"), c("ppent"))),
    _f("return_on_current_assets", PROFITABILITY, ["niadj", "act"],
       lambda c, p: safe_div(c("niadj"), c("act"))),
    # Efficiency and activity
    _f("inventory_to_assets", EFFICIENCY, ["invt", "at"], lambda c, p: safe_div(c("invt"), c("at"))),
    _f("receivables_to_assets", EFFICIENCY, ["rect", "at"], lambda c, p: safe_div(c("rect"), c("at"))),
    _f("payables_to_assets", EFFICIENCY, ["ap", "at"], lambda c, p: safe_div(c("ap"), c("at"))),
    _f("fixed_assets_to_assets", EFFICIENCY, ["ppent", "at"],
       lambda c, p: safe_div(c("ppent"), c("at"))),
    _f("current_assets_to_assets", EFFICIENCY, ["act", "at"],
       lambda c, p: safe_div(c("act"), c("at"))),
    _f("fixed_to_current_assets", EFFICIENCY, ["ppent", "act"],
       lambda c, p: safe_div(c("ppent"), c("act"))),
    _f("capital_intensity_proxy", EFFICIENCY, ["ppent", "act"],
       lambda c, p: safe_div(c("ppent"), c("ppent") + c("act"))),
    # Firm characteristics and dynamics
    _f("log_assets", DYNAMICS, ["at"], lambda c, p: safe_log(c("at"))),
    _f("log_book_equity", DYNAMICS, ["seq"], lambda c, p: safe_log(c("seq"))),
    _f("asset_growth", DYNAMICS, ["at"], lambda c, p: _growth("at", c, p)),
    _f("equity_growth", DYNAMICS, ["seq"], lambda c, p: _growth("seq", c, p)),
    _f("ni_growth", DYNAMICS, ["niadj"], lambda c, p: _growth("niadj", c, p)),
    _f("accruals", DYNAMICS, ["niadj", "oancf", "at"],
       lambda c, p: safe_div(c("niadj") - c("oancf"), c("at"))),
    _f("total_accruals", DYNAMICS, ["niadj", "oancf"], lambda c, p: c("niadj") - c("oancf")),
    _f("delta_nwc_to_assets", DYNAMICS, ["act", "lct", "at"],
       lambda c, p: safe_div((c("act") - c("lct")) - (p("act") - p("lct")), c("at"))),
    _f("capx_to_assets", DYNAMICS, ["capx", "at"], lambda c, p: safe_div(c("capx"), c("at"))),
    _f("delta_fixed_assets_to_assets", DYNAMICS, ["ppent", "at"],
       lambda c, p: safe_div(c("ppent") - p("ppent"), c("at"))),
    _f("roa_lag1", DYNAMICS, ["niadj", "at"], lambda c, p: roa(p)),
    _f("debt_to_assets_lag1", DYNAMICS, ["at"], lambda c, p: debt_to_assets(p)),
    _f("current_ratio_lag1", DYNAMICS, ["act", "lct"], lambda c, p: current_ratio(p)),
    _f("delta_roa", DYNAMICS, ["niadj", "at"], lambda c, p: roa(c) - roa(p)),
    _f("delta_debt_to_assets", DYNAMICS, ["at"],
       lambda c, p: debt_to_assets(c) - debt_to_assets(p)),
    _f("delta_current_ratio", DYNAMICS, ["act", "lct"],
       lambda c, p: current_ratio(c) - current_ratio(p)),
]

FEATURE_NAMES = [f.name for f in CATALOGUE]
FEATURE_GROUP = {f.name: f.group for f in CATALOGUE}

# Identifier columns placed first in the feature table, when present.
ID_COLUMNS = ["gvkey", "fyear", "datadate", "conm", "indfmt", "datafmt", "consol", "ismod"]


def features_of_groups(groups: list[str] | None = None) -> list[str]:
    """Features of the named groups in group order then catalogue order,
    without repeats; unknown group names are ignored."""
    groups = GROUPS if groups is None else groups
    out: list[str] = []
    for g in groups:
        for f in CATALOGUE:
            if f.group == g and f.name not in out:
                out.append(f.name)
    return out


# Panel items whose year t-1 values feed features.
LAGGED_INPUTS = ["at", "act", "lct", "ppent", "seq", "niadj", "dltt", "dlc"]


def source_items(columns: list[str]) -> list[str]:
    """The panel columns that the label and the named columns of the feature
    table are computed from."""
    items = {"niadj", "at"}

    def item(x: str) -> Column:
        items.add(x)
        return F.col(x)

    built = {f.name: f.build for f in CATALOGUE} | {
        "total_debt": lambda c, p: debt(c), "fcf": lambda c, p: fcf(c)}
    for name in columns:
        built.get(name, lambda c, p: c(name))(item, item)
    return sorted(items)


def _accessors(df: DataFrame) -> tuple[Accessor, Accessor]:
    """Current-row and previous-year accessors; absent columns read NULL.
    The previous-year accessor reads columns added by ``with_previous``."""
    cols = set(df.columns)
    prev = prev_accessor([c for c in LAGGED_INPUTS if c in cols])

    def c(x: str) -> Column:
        return F.col(x) if x in cols else F.lit(None).cast("double")

    return c, prev


def with_previous(df: DataFrame, entity: str = ENTITY, period: str = PERIOD,
                  next_cols: list[str] | None = None) -> DataFrame:
    return add_neighbours(df, [c for c in LAGGED_INPUTS if c in df.columns], next_cols,
                          entity, period)


def available(df: DataFrame, features: list[Feature] = CATALOGUE) -> list[Feature]:
    """Features whose required inputs exist in ``df``."""
    cols = set(df.columns)
    return [f for f in features if all(i in cols for i in f.inputs)]


def feature_columns(df: DataFrame, features: list[Feature] = CATALOGUE) -> list[Column]:
    """Feature expressions over ``df``, which must carry ``with_previous``."""
    c, p = _accessors(df)
    return [finite_or_null(f.build(c, p)).alias(f.name) for f in available(df, features)]


def ratio_table(panel: DataFrame, group: str | None = None, entity: str = ENTITY,
                period: str = PERIOD) -> DataFrame:
    """One row per panel row: the key and the features of ``group`` (all
    groups when None)."""
    feats = [f for f in CATALOGUE if group is None or f.group == group]
    wide = with_previous(panel, entity, period)
    return wide.select(entity, period, *feature_columns(wide, feats))


def with_features(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """``panel`` without its amounts and with all features, labelled or not."""
    wide = with_previous(panel, entity, period)
    ids = [c for c in panel.columns if c in ID_COLUMNS]
    return wide.select(*ids, *feature_columns(wide))


def build_features(panel: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """The labelled feature table: ids, ``target``, the catalogue features in
    group order, the other panel columns, then ``total_debt`` and ``fcf``.

    Rows without a next-year row are dropped after the lags are taken. Every
    double becomes NULL where it is NaN or infinite.
    """
    feats = available(panel)
    wide = with_previous(panel, entity, period,
                         next_cols=[x for x in ("niadj", "at") if x in panel.columns])
    c, _ = _accessors(wide)
    with_feats = wide.select(*wide.columns, *feature_columns(wide, feats),
                             debt(c).alias("total_debt"), fcf(c).alias("fcf"))
    labelled = label_next_increase(with_feats, roa, entity, period)
    ids = [x for x in ID_COLUMNS if x in panel.columns]
    names = [f.name for f in feats]
    rest = [x for x in panel.columns if x not in ids] + ["total_debt", "fcf"]
    out = []
    for x in ids + ["target"] + names + rest:
        dt = labelled.schema[x].dataType
        if isinstance(dt, T.DoubleType) and x not in names:
            out.append(finite_or_null(x).alias(x))
        else:
            out.append(F.col(x))
    return labelled.select(*out)
