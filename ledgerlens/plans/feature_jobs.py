"""Feature, label and panel-structure jobs over the clean panel.

The ``*_SQL`` constants restate each result with self-joins on year t-1 and
t+1 instead of windows, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import panel as P
from ledgerlens.operators import point_in_time as known
from ledgerlens.operators import ratios as R
from ledgerlens.plans.cleaning_jobs import CLEAN_PANEL_SQL, clean_panel, filings
from ledgerlens.session import new_output_dir
from ledgerlens.sources.filings import AMOUNT_COLUMNS, write_panel


def build_features(spark: SparkSession, data_dir: str,
                   columns: list[str] | None = None) -> DataFrame:
    """The labelled feature table (lazy). With ``columns`` it has the key, the
    label and these only, and reads no filing items that they don't need."""
    if columns is None:
        return R.build_features(clean_panel(spark, data_dir))
    panel = clean_panel(spark, data_dir, keep=R.source_items(columns))
    return R.build_features(panel).select("gvkey", "fyear", "target", *columns)


def write_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the labelled feature table partitioned by fiscal year."""
    out = out_dir or new_output_dir(spark, "features")
    write_panel(build_features(spark, data_dir), out)
    return out


def feature_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table written once to a new folder under the
    shared folder, one sub-folder per fiscal year, and read back with its own
    column order and types. Readers that slice by year (hold-out, folds)
    then read only the files of the years they keep."""
    ft = build_features(spark, data_dir)
    out = new_output_dir(spark, "features")
    write_panel(ft, out)
    return spark.read.schema(ft.schema).parquet(out).select(*ft.columns)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled features as they could be known at the time, without later
    revisions and late filings."""
    return known.point_in_time_features(filings(spark, data_dir))


def liquidity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratio_table(clean_panel(spark, data_dir, keep=AMOUNT_COLUMNS), R.LIQUIDITY)


def leverage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratio_table(clean_panel(spark, data_dir, keep=AMOUNT_COLUMNS), R.LEVERAGE)


def profitability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratio_table(clean_panel(spark, data_dir, keep=AMOUNT_COLUMNS), R.PROFITABILITY)


def efficiency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratio_table(clean_panel(spark, data_dir, keep=AMOUNT_COLUMNS), R.EFFICIENCY)


def dynamics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratio_table(clean_panel(spark, data_dir, keep=AMOUNT_COLUMNS), R.DYNAMICS)


def raw_previous_row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.raw_previous_row_lags(clean_panel(spark, data_dir, keep=P.LAG_ITEMS))


def two_year_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.two_year_averages(clean_panel(spark, data_dir, keep=P.AVERAGE_ITEMS))


def next_roa_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.next_roa_label(clean_panel(spark, data_dir, keep=["at", "niadj"]))


def roa_improvement_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fiscal year, the share of labelled firms whose ROA rises."""
    return (next_roa_label(spark, data_dir).groupBy("fyear")
            .agg(F.count(F.lit(1)).alias("n_labelled"),
                 F.count_if(F.col("target") == 1).alias("n_up"))
            .withColumn("share_up", F.col("n_up") / F.col("n_labelled")))


def label_attrition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_attrition_by_year(clean_panel(spark, data_dir, keep=[]))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.panel_gap_report(clean_panel(spark, data_dir, keep=[]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"


def _fin(x: str) -> str:
    return f"(CASE WHEN isinf({x}) OR isnan({x}) THEN NULL ELSE {x} END)"


def _debt(a: str) -> str:
    return f"(coalesce({a}.dltt, 0) + coalesce({a}.dlc, 0))"


def _fcf(a: str) -> str:
    return f"({a}.oancf - {a}.capx)"


def _ln(x: str) -> str:
    return f"(CASE WHEN {x} > 0 THEN ln({x}) END)"


def _feature_sql() -> dict[str, str]:
    c, p = "c", "p"

    def cr(a: str) -> str:
        return _div(f"{a}.act", f"{a}.lct")

    def da(a: str) -> str:
        return _div(_debt(a), f'{a}."at"')

    def roa(a: str) -> str:
        return _div(f"{a}.niadj", f'{a}."at"')

    return {
        "current_ratio": cr(c),
        "quick_ratio": _div("c.act - c.invt", "c.lct"),
        "cash_ratio": _div("c.che", "c.lct"),
        "working_cap_to_assets": _div("c.act - c.lct", 'c."at"'),
        "cfo_to_current_liab": _div("c.oancf", "c.lct"),
        "cfo_to_total_liab": _div("c.oancf", "c.lt"),
        "cfo_to_total_debt": _div("c.oancf", _debt(c)),
        "cfo_to_assets": _div("c.oancf", 'c."at"'),
        "fcf_to_assets": _div(_fcf(c), 'c."at"'),
        "fcf_to_debt": _div(_fcf(c), _debt(c)),
        "debt_to_assets": da(c),
        "debt_to_equity": _div("c.lt", "c.seq"),
        "total_liab_to_assets": _div("c.lt", 'c."at"'),
        "equity_to_assets": _div("c.seq", 'c."at"'),
        "equity_to_liab": _div("c.seq", "c.lt"),
        "lt_debt_to_assets": _div("coalesce(c.dltt, 0)", 'c."at"'),
        "st_debt_to_assets": _div("coalesce(c.dlc, 0)", 'c."at"'),
        "current_liab_to_assets": _div("c.lct", 'c."at"'),
        "interest_coverage_ebit": _div("c.ebit", "c.xint"),
        "interest_coverage_ebitda": _div("c.oibdp", "c.xint"),
        "fixed_assets_to_lt_debt": _div("c.ppent", "c.dltt"),
        "roa": roa(c),
        "roa_avg_assets": _div("c.niadj", '(c."at" + p."at") / 2'),
        "roe": _div("c.niadj", "c.seq"),
        "roe_avg_equity": _div("c.niadj", "(c.seq + p.seq) / 2"),
        "roic_proxy": _div("c.ebit", 'c."at" - c.lct'),
        "return_on_fixed_assets": _div("c.niadj", "c.ppent"),
        "return_on_current_assets": _div("c.niadj", "c.act"),
        "inventory_to_assets": _div("c.invt", 'c."at"'),
        "receivables_to_assets": _div("c.rect", 'c."at"'),
        "payables_to_assets": _div("c.ap", 'c."at"'),
        "fixed_assets_to_assets": _div("c.ppent", 'c."at"'),
        "current_assets_to_assets": _div("c.act", 'c."at"'),
        "fixed_to_current_assets": _div("c.ppent", "c.act"),
        "capital_intensity_proxy": _div("c.ppent", "c.ppent + c.act"),
        "log_assets": _ln('c."at"'),
        "log_book_equity": _ln("c.seq"),
        "asset_growth": _div('c."at" - p."at"', 'p."at"'),
        "equity_growth": _div("c.seq - p.seq", "p.seq"),
        "ni_growth": _div("c.niadj - p.niadj", "p.niadj"),
        "accruals": _div("c.niadj - c.oancf", 'c."at"'),
        "total_accruals": "(c.niadj - c.oancf)",
        "delta_nwc_to_assets": _div("(c.act - c.lct) - (p.act - p.lct)", 'c."at"'),
        "capx_to_assets": _div("c.capx", 'c."at"'),
        "delta_fixed_assets_to_assets": _div("c.ppent - p.ppent", 'c."at"'),
        "roa_lag1": roa(p),
        "debt_to_assets_lag1": da(p),
        "current_ratio_lag1": cr(p),
        "delta_roa": f"({roa(c)} - {roa(p)})",
        "delta_debt_to_assets": f"({da(c)} - {da(p)})",
        "delta_current_ratio": f"({cr(c)} - {cr(p)})",
    }


FEATURE_SQL = _feature_sql()

_JOINED = f"""
WITH clean AS ({CLEAN_PANEL_SQL}),
j AS (
  SELECT c.*, {", ".join(f'{_fin(e)} AS {n}' for n, e in FEATURE_SQL.items())},
         {_debt("c")} AS total_debt, {_fcf("c")} AS fcf,
         n.gvkey IS NOT NULL AS labelled,
         CASE WHEN {_fin(_div("n.niadj", 'n."at"'))} > {_fin(_div("c.niadj", 'c."at"'))}
              THEN 1 ELSE 0 END AS target
  FROM clean c
  LEFT JOIN clean p ON p.gvkey = c.gvkey AND p.fyear = c.fyear - 1
  LEFT JOIN clean n ON n.gvkey = c.gvkey AND n.fyear = c.fyear + 1)
"""


def _ratio_sql(group: str) -> str:
    names = [f.name for f in R.CATALOGUE if f.group == group]
    return f"{_JOINED} SELECT gvkey, fyear, {', '.join(names)} FROM j"


LIQUIDITY_RATIOS_SQL = _ratio_sql(R.LIQUIDITY)
LEVERAGE_RATIOS_SQL = _ratio_sql(R.LEVERAGE)
PROFITABILITY_RATIOS_SQL = _ratio_sql(R.PROFITABILITY)
EFFICIENCY_RATIOS_SQL = _ratio_sql(R.EFFICIENCY)
DYNAMICS_FEATURES_SQL = _ratio_sql(R.DYNAMICS)

_IDS = ["gvkey", "fyear", "datadate", "conm", "indfmt", "datafmt", "consol", "ismod"]
_REST = ["popsrc", "curcd", "at", "niadj", "act", "che", "rect", "invt", "ppent", "lt",
         "lct", "ap", "dlc", "dltt", "seq", "oibdp", "ebit", "xint", "oancf", "capx",
         "prcc_c", "prcc_f", "loaded_at", "source_file", "source_line", "total_debt", "fcf"]
_DOUBLE_REST = set(_REST) - {"popsrc", "curcd", "loaded_at", "source_file", "source_line"}

FEATURE_TABLE_SQL = f"""{_JOINED}
SELECT {", ".join(_IDS)}, target, {", ".join(FEATURE_SQL)},
       {", ".join((_fin(f'"{x}"') + f' AS "{x}"') if x in _DOUBLE_REST else f'"{x}"' for x in _REST)}
FROM j WHERE labelled
"""

RAW_PREVIOUS_ROW_LAGS_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL}),
k AS (SELECT *, lag(fyear) OVER w AS fl,
      {", ".join(f'lag("{x}") OVER w AS "{x}_l"' for x in P.LAG_ITEMS)}
      FROM clean WHERE gvkey IS NOT NULL AND fyear IS NOT NULL
      WINDOW w AS (PARTITION BY gvkey ORDER BY fyear))
SELECT gvkey, fyear, fl AS fyear_lag1, {", ".join(f'"{x}_l" AS {x}_lag1' for x in P.LAG_ITEMS)} FROM k
UNION ALL
SELECT gvkey, fyear, NULL, {", ".join('NULL' for _ in P.LAG_ITEMS)}
FROM clean WHERE gvkey IS NULL OR fyear IS NULL
"""

TWO_YEAR_AVERAGES_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL})
SELECT c.gvkey, c.fyear, {", ".join(_fin(f'(c."{x}" + p."{x}") / 2') + f" AS avg_{x}" for x in P.AVERAGE_ITEMS)}
FROM clean c LEFT JOIN clean p ON p.gvkey = c.gvkey AND p.fyear = c.fyear - 1
"""

NEXT_ROA_LABEL_SQL = f"{_JOINED} SELECT gvkey, fyear, roa, target FROM j WHERE labelled"

ROA_IMPROVEMENT_SHARE_BY_YEAR_SQL = f"""{_JOINED}
SELECT fyear, count(*) AS n_labelled, count(*) FILTER (WHERE target = 1) AS n_up,
       count(*) FILTER (WHERE target = 1) / count(*) AS share_up
FROM j WHERE labelled GROUP BY fyear
"""

LABEL_ATTRITION_BY_YEAR_SQL = f"""{_JOINED},
m AS (SELECT gvkey, max(fyear) AS last_fyear FROM clean WHERE gvkey IS NOT NULL GROUP BY gvkey)
SELECT j.fyear, count(*) AS n_clean, count(*) FILTER (WHERE labelled) AS n_labelled,
  count(*) FILTER (WHERE j.gvkey IS NULL OR j.fyear IS NULL) AS dropped_null_key,
  count(*) FILTER (WHERE j.gvkey IS NOT NULL AND j.fyear IS NOT NULL
                   AND j.fyear >= m.last_fyear) AS dropped_last,
  count(*) FILTER (WHERE j.gvkey IS NOT NULL AND j.fyear IS NOT NULL
                   AND j.fyear < m.last_fyear AND NOT labelled) AS dropped_gap
FROM j LEFT JOIN m ON m.gvkey = j.gvkey GROUP BY j.fyear
"""

PANEL_GAP_REPORT_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL}),
k AS (SELECT DISTINCT gvkey, fyear FROM clean WHERE gvkey IS NOT NULL AND fyear IS NOT NULL),
s AS (SELECT gvkey, fyear, fyear - row_number() OVER (PARTITION BY gvkey ORDER BY fyear) AS grp FROM k)
SELECT gvkey, min(fyear) AS first_year, max(fyear) AS last_year,
       CAST(count(*) AS INT) AS n_years,
       CAST(max(fyear) - min(fyear) + 1 - count(*) AS INT) AS n_gaps,
       CAST(count(DISTINCT grp) AS INT) AS n_spells
FROM s GROUP BY gvkey
"""
