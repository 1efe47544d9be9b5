"""Ingest of raw CSV export lines (one text line per row) into typed
filing rows, each file parsed by its own header.

Tokenising a line is the only Python step (the standard ``csv`` module in
Arrow batches; it handles quoted fields and doubled quotes). Header lookup,
field-count checks, typing and quarantine are Spark expressions, and each
file's header reaches its lines by an equi-join on the file name.
"""

from __future__ import annotations

import csv

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalar import number
from ledgerlens.session import materialize, ship_library
from ledgerlens.sources.filings import AMOUNT_COLUMNS, FILING_COLUMNS

# Tokens that mean "no value" in the exports.
NULL_TOKENS = ["", "NA", "N/A"]

_INT = {"fyear", "ismod"}
_DOUBLE = set(AMOUNT_COLUMNS)


def _split_line(line: str | None):
    if line is None:
        return None
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else []


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_csv_line(lines: pd.Series) -> pd.Series:
    """Fields of each line (comma-separated, double-quoted fields may hold
    commas, a doubled quote is a quote); NULL for malformed quoting."""
    return pd.Series([_split_line(x) for x in lines], dtype=object)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines (source_file, line_no, line) of the CSV files at
    ``path``. Lines are numbered within each block that Spark reads of a file,
    then moved on by the lines of the blocks before it, so a large file is
    never ordered as a whole."""
    place = ["source_file", "block"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(*place).agg(F.count("*").alias("n")).select(
        *place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = lines.withColumn("n", F.row_number().over(Window.partitionBy(*place).orderBy("id")))
    return numbered.join(offsets, place).select(
        "source_file", (F.col("offset") + F.col("n")).cast("int").alias("line_no"), "line")


def _token(fields: Column, position: Column) -> Column:
    raw = F.when(position > 0, F.try_element_at(fields, position))
    return F.when(~raw.isin(*NULL_TOKENS), raw)


def parse_export_lines(lines: DataFrame, absent: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) from (source_file, line_no, line). With
    ``absent``, an array column of this name lists the filing columns that the
    row's file doesn't have.

    Line 1 of a file is its header; blank lines and repeats of the header
    are skipped. A line whose field count differs from its header's, whose
    quoting is malformed, or whose int or double field does not parse is
    quarantined whole with its reason. So is every line of a file without a
    line 1, or whose line 1 is malformed or names no known column.
    """
    ship_library(lines.sparkSession)
    tok = lines.select("source_file", "line_no", "line",
                       split_csv_line(F.col("line")).alias("fields"))
    names = F.transform("fields", lambda x: F.lower(F.trim(x)))
    # Per file: the header line and each filing column's position in it
    # (0 when the file lacks the column).
    headers = tok.filter(F.col("line_no") == 1).select(
        "source_file", F.lower(F.trim(F.col("line"))).alias("header_line"),
        F.size(names).alias("n_fields"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"_pos_{c}")
          for c in FILING_COLUMNS],
        F.array_except(F.lit(FILING_COLUMNS), F.coalesce(names, F.array())).alias("_absent"))
    # One small header row per file: adaptive execution broadcasts them when
    # they turn out small and otherwise splits the lines of a dominant file.
    known = F.greatest(F.lit(0), *[F.col(f"_pos_{c}") for c in FILING_COLUMNS]) > 0
    headers = headers.withColumn("header_ok", F.coalesce(known, F.lit(False)))
    joined = tok.join(headers, "source_file", "left").withColumn(
        "no_header", F.when(F.col("header_ok").isNull(), F.lit("no header line"))
        .when(~F.col("header_ok"), F.lit("malformed header")))
    text = F.coalesce(F.trim(F.col("line")), F.lit(""))
    is_data = (F.col("line_no") > 1) & (F.lower(text) != F.col("header_line"))
    body = joined.filter((text != "") & (F.col("no_header").isNotNull() | is_data))
    fields = F.col("fields")
    # Tokens by header name first, then types: two small projections keep
    # the generated code of each under the JVM method size limit.
    tokens = body.select("source_file", "line_no", "line", "_absent",
                         F.when(F.col("no_header").isNotNull(), F.col("no_header"))
                         .when(fields.isNull(), F.lit("malformed quoting"))
                         .when(F.size(fields) != F.col("n_fields"), F.lit("field count"))
                         .alias("shape"),
                         *[_token(fields, F.col(f"_pos_{c}")).alias(c) for c in FILING_COLUMNS])
    typed, failures = [], []
    for c in FILING_COLUMNS:
        tok_c = F.col(c)
        if c in _INT:
            v = tok_c.try_cast("int")
        elif c in _DOUBLE:
            d = number(tok_c)
            v = F.when(~F.isnan(d), d)
        else:
            v = tok_c
        typed.append(v.alias(c))
        if c in _INT or c in _DOUBLE:
            bad = tok_c.isNotNull() & (tok_c.try_cast("int") if c in _INT else number(tok_c)).isNull()
            failures.append(F.when(bad, F.lit(f"unparseable {c}")))
    reason = F.coalesce(F.col("shape"), *failures)
    # Written once, so that both outputs share one pass over the lines.
    checked = materialize(tokens.select("source_file", "line_no", "line", "_absent", reason.alias("reason"), *typed),
                          "checked-lines")
    good = checked.filter(F.col("reason").isNull()).select(
        *FILING_COLUMNS, "source_file", F.col("line_no").alias("source_line"),
        *([F.col("_absent").alias(absent)] if absent else []))
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "line")
    return good, bad
