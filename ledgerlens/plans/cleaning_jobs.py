"""Cleaning and data-quality jobs over the filings landing table.

Each ``*_SQL`` constant states the same result in plain SQL over the
landing tables (``filings``, ``filing_lines``, ``var_labels``); the tests
run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning
from ledgerlens.session import new_output_dir, table_path
from ledgerlens.sources.filings import LANDING_SCHEMA, read_filings, write_panel

CLEAN_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# The catalog view that always shows the latest clean panel.
PANEL_VIEW = "clean_panel"


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_filings(spark, table_path(data_dir, "filings"))


def clean_panel(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean firm-year panel, computed lazily from the landing table
    (all columns, or the key, ordering columns and ``keep``)."""
    return cleaning.clean(filings(spark, data_dir), keep=keep)


def run_clean_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The whole cleaning job: write the clean panel partitioned by fiscal
    year, the cleaning funnel and the duplicate report into ``out_dir``, a
    new folder (an existing one is never overwritten; readers switch to the
    new panel by its path). Returns the written paths."""
    raw = filings(spark, data_dir)
    paths = {"panel": f"{out_dir}/clean_panel", "funnel": f"{out_dir}/cleaning_funnel",
             "duplicates": f"{out_dir}/duplicate_key_report"}
    write_panel(cleaning.clean(raw), paths["panel"])
    cleaning.cleaning_funnel(raw).write.mode("errorifexists").parquet(paths["funnel"])
    cleaning.duplicate_key_rows(raw).write.mode("errorifexists").parquet(paths["duplicates"])
    return paths


def read_clean_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a written clean panel back in its column order."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in LANDING_SCHEMA.fields])
    schema["datadate"].dataType = T.DateType()
    schema["prcc_c"].dataType = T.DoubleType()
    schema["prcc_f"].dataType = T.DoubleType()
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def publish_clean_panel(spark: SparkSession, path: str, view: str = PANEL_VIEW) -> None:
    """Point the catalog view ``view`` at a written clean panel. Readers that use
    the name get the new panel from their next query on; running ones keep theirs."""
    columns = ", ".join(f"`{c}`" for c in CLEAN_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder under the shared folder, publish
    the clean panel as the view ``clean_panel`` and return it."""
    out = new_output_dir(spark, "clean")
    paths = run_clean_job(spark, data_dir, out)
    publish_clean_panel(spark, paths["panel"])
    return read_clean_panel(spark, paths["panel"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(filings(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_key_rows(filings(spark, data_dir))


def drop_reason_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_reason_audit(filings(spark, data_dir))


def currency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.currency_check(clean_panel(spark, data_dir, keep=["curcd"]))


def text_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.text_column_audit(filings(spark, data_dir))


def panel_frequency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.panel_frequency_check(filings(spark, data_dir))


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.restatement_report(filings(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

STANDARD_FILTER_SQL = ("indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'")
VALID_FILTER_SQL = ('"at" > 0 AND NOT isnan("at") AND niadj IS NOT NULL AND NOT isnan(niadj)')

_AMOUNTS = ["at", "niadj", "act", "che", "rect", "invt", "ppent", "lt", "lct", "ap",
            "dlc", "dltt", "seq", "oibdp", "ebit", "xint", "oancf", "capx"]


def _nan_null(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"'


def _price(c: str) -> str:
    v = f"TRY_CAST(replace({c}, ',', '.') AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {c}"


CLEAN_PANEL_SQL = f"""
SELECT gvkey, fyear, datadate, indfmt, datafmt, popsrc, consol, conm, curcd, ismod,
       {", ".join(_nan_null(c) for c in _AMOUNTS)},
       {_price("prcc_c")}, {_price("prcc_f")}, loaded_at, source_file, source_line
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY gvkey, fyear
      ORDER BY datadate IS NULL DESC, datadate DESC, loaded_at DESC,
               source_file DESC, source_line DESC) AS rn
  FROM (
    SELECT * REPLACE (
      CASE WHEN regexp_full_match(datadate, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
           THEN CAST(try_strptime(datadate, '%Y-%m-%d') AS DATE) END AS datadate)
    FROM filings
    WHERE {STANDARD_FILTER_SQL} AND {VALID_FILTER_SQL}
  )
) WHERE rn = 1
"""

CLEAN_FILINGS_SQL = CLEAN_PANEL_SQL

CLEANING_FUNNEL_SQL = f"""
WITH s AS (
  SELECT gvkey, fyear,
    indfmt = 'INDL' AS p1,
    indfmt = 'INDL' AND datafmt = 'STD' AS p2,
    indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AS p3,
    {STANDARD_FILTER_SQL} AS p4,
    {STANDARD_FILTER_SQL} AND {VALID_FILTER_SQL} AS p5
  FROM filings),
t AS (
  SELECT count(*) AS r0,
    count(*) FILTER (WHERE p1) AS r1, count(*) FILTER (WHERE p2) AS r2,
    count(*) FILTER (WHERE p3) AS r3, count(*) FILTER (WHERE p4) AS r4,
    count(*) FILTER (WHERE p5) AS r5,
    count(DISTINCT (gvkey, fyear)) FILTER (WHERE p1) AS k1,
    count(DISTINCT (gvkey, fyear)) FILTER (WHERE p2) AS k2,
    count(DISTINCT (gvkey, fyear)) FILTER (WHERE p3) AS k3,
    count(DISTINCT (gvkey, fyear)) FILTER (WHERE p4) AS k4,
    count(DISTINCT (gvkey, fyear)) FILTER (WHERE p5) AS k5
  FROM s)
SELECT step_no, step, rows_in, rows_out, rows_in - rows_out AS dropped, distinct_keys FROM (
  SELECT 1 AS step_no, 'indfmt' AS step, r0 AS rows_in, r1 AS rows_out, k1 AS distinct_keys FROM t
  UNION ALL SELECT 2, 'datafmt', r1, r2, k2 FROM t
  UNION ALL SELECT 3, 'popsrc', r2, r3, k3 FROM t
  UNION ALL SELECT 4, 'consol', r3, r4, k4 FROM t
  UNION ALL SELECT 5, 'valid_financials', r4, r5, k5 FROM t
  UNION ALL SELECT 6, 'dedupe', r5, k5, k5 FROM t)
ORDER BY step_no
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY gvkey, fyear) AS n_rows
  FROM filings WHERE {STANDARD_FILTER_SQL} AND {VALID_FILTER_SQL})
WHERE n_rows > 1
"""

DROP_REASON_AUDIT_SQL = """
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE "at" IS NULL OR isnan("at")) AS at_missing,
  count(*) FILTER (WHERE "at" <= 0) AS at_nonpositive,
  count(*) FILTER (WHERE niadj IS NULL OR isnan(niadj)) AS niadj_missing,
  count(*) FILTER (WHERE "at" IS NULL OR isnan("at") OR "at" <= 0
                   OR niadj IS NULL OR isnan(niadj)) AS any_reason
FROM filings
"""

CURRENCY_CHECK_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL})
SELECT curcd, count(*) AS n_rows,
  (SELECT count(*) FROM clean WHERE curcd IS DISTINCT FROM 'USD') AS non_usd
FROM clean WHERE curcd IS NOT NULL GROUP BY curcd
"""

TEXT_COLUMN_AUDIT_SQL = """
WITH v AS (
  SELECT 'prcc_c' AS "column", prcc_c AS value FROM filings WHERE prcc_c IS NOT NULL
  UNION SELECT 'prcc_f', prcc_f FROM filings WHERE prcc_f IS NOT NULL
  UNION SELECT 'source_file', source_file FROM filings WHERE source_file IS NOT NULL),
r AS (SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) AS INT) AS rank,
             value FROM v)
SELECT * FROM r WHERE rank <= 5
"""

PANEL_FREQUENCY_CHECK_SQL = """
WITH y AS (SELECT gvkey, fyear, count(*) AS c FROM filings WHERE gvkey IS NOT NULL GROUP BY ALL),
f AS (SELECT gvkey, sum(c)::BIGINT AS n_rows, count(fyear) AS n_years,
             count(*) FILTER (WHERE c > 1) AS years_with_several FROM y GROUP BY gvkey)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, gvkey) AS INT) AS rank, *
FROM f ORDER BY n_rows DESC, gvkey LIMIT 5
"""

RESTATEMENT_REPORT_SQL = f"""
SELECT gvkey, fyear, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  min("at") FILTER (WHERE NOT isnan("at")) AS at_min,
  max("at") FILTER (WHERE NOT isnan("at")) AS at_max
FROM filings WHERE {STANDARD_FILTER_SQL}
GROUP BY gvkey, fyear HAVING count(*) >= 2
"""
