"""Landing-table readers with explicit schemas, and panel writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Accounting amounts carried by a filing, in millions.
AMOUNT_COLUMNS = [
    "at", "niadj", "act", "che", "rect", "invt", "ppent", "lt", "lct", "ap",
    "dlc", "dltt", "seq", "oibdp", "ebit", "xint", "oancf", "capx",
]

# Filing columns from the firm key to the closing prices, in file order.
FILING_COLUMNS = [
    "gvkey", "fyear", "datadate", "indfmt", "datafmt", "popsrc", "consol",
    "conm", "curcd", "ismod", *AMOUNT_COLUMNS, "prcc_c", "prcc_f",
]

_INT_COLUMNS = {"fyear", "ismod"}


def _filing_field(name: str) -> T.StructField:
    if name in _INT_COLUMNS:
        return T.StructField(name, T.IntegerType())
    if name in AMOUNT_COLUMNS:
        return T.StructField(name, T.DoubleType())
    return T.StructField(name, T.StringType())


FILING_SCHEMA = T.StructType([_filing_field(c) for c in FILING_COLUMNS])

LANDING_SCHEMA = T.StructType(FILING_SCHEMA.fields + [
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.IntegerType()),
])

FILING_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

VAR_LABELS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("section", T.StringType()),
])


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """The landing table of raw annual filings, read with its schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_filing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export lines, one text line per row."""
    return spark.read.schema(FILING_LINES_SCHEMA).parquet(path)


def read_var_labels(spark: SparkSession, path: str) -> DataFrame:
    """Descriptions of column codes."""
    return spark.read.schema(VAR_LABELS_SCHEMA).parquet(path)


def write_panel(df: DataFrame, path: str, period: str = "fyear") -> None:
    """Write a panel table to the new folder ``path``, partitioned by period
    so that year-sliced readers (splits, folds) prune files. An existing
    folder is left alone and the write fails."""
    df.write.mode("errorifexists").partitionBy(period).parquet(path)
