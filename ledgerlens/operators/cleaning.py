"""Cleaning of raw filings into a firm-year panel.

Every rule is a Column predicate so that the cleaning job, the funnel and
the audits share one definition and Catalyst fuses them into one scan.
Deduplication is an aggregation (``max_by`` over a sort key), not a window:
a firm-year with hundreds of revisions is reduced map-side before the
shuffle, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalar import (
    decimal_comma_double,
    is_missing,
    lenient_date,
    nan_to_null,
)

# Standard-format codes kept by the code filters, in the order applied:
# industrial format, standardised data, domestic population, consolidated.
STANDARD_CODES = [("indfmt", "INDL"), ("datafmt", "STD"), ("popsrc", "D"), ("consol", "C")]

KEY = ["gvkey", "fyear"]

# Columns holding prices as text that may use a decimal comma.
PRICE_TEXT_COLUMNS = ["prcc_c", "prcc_f"]

# Tie-breaks after the balance-sheet date when several rows claim a firm-year.
ARRIVAL_ORDER = ["loaded_at", "source_file", "source_line"]


def code_rules(df: DataFrame, codes=STANDARD_CODES) -> list[tuple[str, Column]]:
    """(name, predicate) per code filter whose column exists. Comparison is
    exact; a NULL code gives a NULL predicate, which fails a filter and is
    not counted, and plain comparisons reach the Parquet reader as pushed
    filters."""
    return [(c, F.col(c) == F.lit(v)) for c, v in codes if c in df.columns]


def validity_rule(df: DataFrame) -> list[tuple[str, Column]]:
    """Positive total assets and present net income (NaN is missing). A
    negative income is kept. Skipped if either column is absent."""
    if "at" not in df.columns or "niadj" not in df.columns:
        return []
    ok = ((F.col("at") > 0) & ~F.isnan("at")
          & F.col("niadj").isNotNull() & ~F.isnan("niadj"))
    return [("valid_financials", ok)]


def all_rules(df: DataFrame, codes=STANDARD_CODES) -> list[tuple[str, Column]]:
    return code_rules(df, codes) + validity_rule(df)


def apply_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    if not rules:
        return df
    return df.filter(reduce(lambda a, b: a & b, [p for _, p in rules]))


def filter_standard(df: DataFrame, codes=STANDARD_CODES) -> DataFrame:
    """Code filters, then the validity filter."""
    return apply_rules(df, all_rules(df, codes))


def filter_by_header(df: DataFrame, absent: str, codes=STANDARD_CODES) -> DataFrame:
    """The standard filters for rows of files with differing columns. The array
    column ``absent`` names the columns a row's file lacks (null: none); a code
    filter without its column is skipped for the row, and so is the validity
    filter when either amount is lacking."""
    def lacks(*columns: str) -> Column:
        return F.coalesce(F.arrays_overlap(absent, F.lit(list(columns))), F.lit(False))

    rules = [(name, lacks(name) | rule) for name, rule in code_rules(df, codes)]
    rules += [(name, lacks("at", "niadj") | rule) for name, rule in validity_rule(df)]
    return apply_rules(df, rules)


def latest_per_key(df: DataFrame, key=KEY, date_col: str = "datadate",
                   tiebreak=ARRIVAL_ORDER) -> DataFrame:
    """One row per key (NULL keys equal): the latest ``date_col`` with a NULL
    date counting as latest, then the latest by ``tiebreak``.

    Implemented as ``max_by(row, sort_key)`` grouped by key, which Spark
    pre-aggregates on the map side.
    """
    cols = df.columns
    order = [F.col(date_col).isNull().alias("_date_null"), F.col(date_col).alias("_date")]
    order += [F.col(c) for c in tiebreak if c in cols]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_row")).select("_row.*")


def parse_clean_types(df: DataFrame) -> DataFrame:
    """Dates to DATE, price text to double, NaN in any double to NULL."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c == "datadate" and isinstance(f.dataType, T.StringType):
            out.append(lenient_date(c).alias(c))
        elif c in PRICE_TEXT_COLUMNS and isinstance(f.dataType, T.StringType):
            out.append(decimal_comma_double(c).alias(c))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean(raw: DataFrame, codes=STANDARD_CODES, keep: list[str] | None = None) -> DataFrame:
    """Raw filings to the clean panel: standard formats, valid assets and
    income, latest row per firm-year, repaired prices and dates.

    ``keep`` limits the carried columns (beyond the key and the ordering
    columns) so that a caller needing a few items reads only those.
    """
    return _one_per_firm_year(raw, filter_standard(raw, codes), keep)


def clean_merged(raw: DataFrame, absent: str) -> DataFrame:
    """The clean panel of filings from files with differing columns, filtered as in
    ``filter_by_header``. Among rows of equal date a null ``loaded_at`` is earliest."""
    return _one_per_firm_year(raw, filter_by_header(raw, absent).drop(absent), None)


def _one_per_firm_year(raw: DataFrame, filtered: DataFrame, keep: list[str] | None) -> DataFrame:
    if keep is not None:
        carried = KEY + ["datadate"] + ARRIVAL_ORDER + [c for c in keep if c in raw.columns]
        filtered = filtered.select(*[c for c in raw.columns if c in set(carried)])
    with_date = filtered
    if "datadate" in raw.columns and isinstance(raw.schema["datadate"].dataType, T.StringType):
        with_date = filtered.withColumn("datadate", lenient_date("datadate"))
    deduped = latest_per_key(with_date)
    return parse_clean_types(deduped)


def cleaning_funnel(raw: DataFrame, codes=STANDARD_CODES) -> DataFrame:
    """Rows in, out, dropped and distinct keys after each successive rule.

    One pass: a grouped pre-aggregation per firm-year counts how many rows
    survive each cumulative rule, then a global aggregation sums them.
    """
    rules = all_rules(raw, codes)
    cumulative = []
    acc = F.lit(True)
    for _, p in rules:
        acc = acc & p
        cumulative.append(acc)
    per_key = raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n0"),
        *[F.count_if(p).alias(f"n{i + 1}") for i, p in enumerate(cumulative)])
    k = len(cumulative)
    totals = per_key.agg(
        F.sum("n0").alias("rows_0"),
        *[F.sum(f"n{i}").alias(f"rows_{i}") for i in range(1, k + 1)],
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"keys_{i}") for i in range(1, k + 1)],
    )
    names = [n for n, _ in rules] + ["dedupe"]
    steps = []
    for i, name in enumerate(names):
        rows_in = F.col(f"rows_{i}")
        if name == "dedupe":
            rows_out = F.col(f"keys_{k}")
            keys_out = F.col(f"keys_{k}")
        else:
            rows_out = F.col(f"rows_{i + 1}")
            keys_out = F.col(f"keys_{i + 1}")
        steps.append(F.struct(
            F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
            F.coalesce(rows_in, F.lit(0)).cast("bigint").alias("rows_in"),
            F.coalesce(rows_out, F.lit(0)).cast("bigint").alias("rows_out"),
            F.coalesce(keys_out, F.lit(0)).cast("bigint").alias("distinct_keys")))
    return (totals.select(F.explode(F.array(*steps)).alias("s"))
            .select("s.step_no", "s.step", "s.rows_in", "s.rows_out",
                    (F.col("s.rows_in") - F.col("s.rows_out")).alias("dropped"),
                    "s.distinct_keys"))


def _null_safe_key_join(left: DataFrame, right: DataFrame, key=KEY) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key],
                     *[c for c in right.columns if c not in key])
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in key])
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in key])


def duplicate_key_rows(raw: DataFrame, codes=STANDARD_CODES, key=KEY) -> DataFrame:
    """Filtered rows whose key occurs more than once, with ``n_rows``.

    Key counts are a partial aggregation; only keys seen twice or more are
    joined back (sort-merge join, split by adaptive skew handling when one
    key dominates).
    """
    filtered = filter_standard(raw, codes)
    counts = (filtered.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1))
    return _null_safe_key_join(filtered, counts, key).select(*raw.columns, "n_rows")


def drop_reason_audit(raw: DataFrame) -> DataFrame:
    """On unfiltered rows: missing or non-positive assets, missing income."""
    at_missing = is_missing("at")
    at_nonpos = F.coalesce(F.col("at") <= 0, F.lit(False))
    ni_missing = is_missing("niadj")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(at_missing).alias("at_missing"),
        F.count_if(at_nonpos).alias("at_nonpositive"),
        F.count_if(ni_missing).alias("niadj_missing"),
        F.count_if(at_missing | at_nonpos | ni_missing).alias("any_reason"))


def currency_check(panel: DataFrame, expected: str = "USD") -> DataFrame:
    """Rows per reporting currency and the rows not in ``expected``
    (a NULL currency counts as not expected)."""
    per = panel.groupBy("curcd").agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    non = F.sum(F.when(~F.col("curcd").eqNullSafe(F.lit(expected)), F.col("n_rows"))
                .otherwise(0)).over(everything)
    return (per.withColumn("non_usd", non.cast("bigint"))
            .filter(F.col("curcd").isNotNull())
            .select("curcd", "n_rows", "non_usd"))


def restatement_report(raw: DataFrame, codes=STANDARD_CODES, key=KEY) -> DataFrame:
    """Firm-years filed more than once in standard format: arrivals, load
    span and the range of total assets."""
    std = apply_rules(raw, code_rules(raw, codes))
    at_ok = F.when(~is_missing("at"), F.col("at"))
    return (std.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(at_ok).alias("at_min"),
        F.max(at_ok).alias("at_max"))
        .filter(F.col("n_rows") >= 2))


def panel_frequency_check(raw: DataFrame, top_n: int = 5, entity: str = "gvkey",
                          period: str = "fyear") -> DataFrame:
    """For the firms with the most rows: rows, distinct years and years filed
    more than once. Per firm-year counts are pre-aggregated, then per firm,
    then a distributed top-n."""
    per_year = (raw.filter(F.col(entity).isNotNull())
                .groupBy(entity, period).agg(F.count(F.lit(1)).alias("c")))
    per_firm = per_year.groupBy(entity).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(period).cast("bigint").alias("n_years"),
        F.count_if(F.col("c") > 1).cast("bigint").alias("years_with_several"))
    top = per_firm.orderBy(F.desc("n_rows"), F.asc(entity)).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(entity)))
    return top.select(rank.cast("int").alias("rank"), entity, "n_rows", "n_years",
                      "years_with_several")


# String columns expected to hold text: identifiers, names and codes.
TEXT_ALLOW_LIST = ["gvkey", "conm", "tic", "cusip", "cik", "indfmt", "datafmt",
                   "popsrc", "consol", "curcd", "costat", "fic", "exchg"]


def text_column_audit(raw: DataFrame, allow=TEXT_ALLOW_LIST, samples: int = 5) -> DataFrame:
    """String columns not expected to be text, each with its smallest
    distinct values. Each column is a distributed distinct + top-k, so no
    column's values are gathered in one task."""
    flagged = [f.name for f in raw.schema.fields
               if isinstance(f.dataType, T.StringType)
               and f.name not in allow and not f.name.endswith("date")]
    spark = raw.sparkSession
    schema = "column string, rank int, value string"
    if not flagged:
        return spark.createDataFrame([], schema)
    parts = []
    for c in flagged:
        vals = (raw.select(F.col(c).alias("value")).filter(F.col("value").isNotNull())
                .distinct().orderBy("value").limit(samples))
        ranked = vals.select(
            F.lit(c).alias("column"),
            F.row_number().over(Window.orderBy("value")).cast("int").alias("rank"),
            "value")
        placeholder = spark.range(1).select(
            F.lit(c).alias("column"), F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("value"))
        # A column without any value keeps one row with a NULL sample.
        parts.append(ranked.unionByName(
            placeholder.join(ranked.select(F.lit(1).alias("rank")).limit(1),
                             "rank", "left_anti")))
    return reduce(DataFrame.unionByName, parts)
