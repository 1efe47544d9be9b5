"""Ingest of legacy CSV exports: into the filings landing table, or merged with it
into one clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import clean_merged
from ledgerlens.plans.cleaning_jobs import CLEAN_COLUMNS, filings, read_clean_panel
from ledgerlens.session import new_output_dir, table_path
from ledgerlens.sources.csv_export import parse_export_lines, read_csv_lines
from ledgerlens.sources.filings import read_filing_lines, write_panel


def run_ingest(spark: SparkSession, lines_path: str, landing_path: str,
               quarantine_path: str) -> None:
    """Append typed rows to the landing table and quarantined lines (file,
    line number, reason, text) to the quarantine table."""
    _land(read_filing_lines(spark, lines_path), landing_path, quarantine_path)


def ingest_csv_files(spark: SparkSession, csv_path: str, landing_path: str,
                     quarantine_path: str) -> None:
    """The same for a CSV file, or a folder of them, as exported."""
    _land(read_csv_lines(spark, csv_path), landing_path, quarantine_path)


def _land(lines: DataFrame, landing_path: str, quarantine_path: str) -> None:
    good, bad = parse_export_lines(lines)
    good.write.mode("append").parquet(landing_path)
    bad.write.mode("append").parquet(quarantine_path)


def ingest_filing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export lines into a fresh landing folder and return the
    typed rows appended there."""
    out = new_output_dir(spark, "ingest")
    run_ingest(spark, table_path(data_dir, "filing_lines"), f"{out}/landing",
               f"{out}/quarantine")
    return spark.read.parquet(f"{out}/landing")


def merge_exports(landed: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """One clean panel from landed filings and the lines of CSV exports, whose files
    may lack columns, order them differently or write them in upper case. Writes the
    panel and the quarantined lines into ``out_dir``, a new folder."""
    good, bad = parse_export_lines(lines, absent="absent")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    panel = clean_merged(landed.unionByName(good, allowMissingColumns=True), "absent")
    write_panel(panel.select(*CLEAN_COLUMNS), f"{out_dir}/panel")
    return read_clean_panel(landed.sparkSession, f"{out_dir}/panel")


def merge_csv_folder(spark: SparkSession, data_dir: str, csv_path: str, out_dir: str) -> DataFrame:
    """The same for a CSV file, or a folder of them, as exported."""
    return merge_exports(filings(spark, data_dir), read_csv_lines(spark, csv_path), out_dir)


def merge_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored export lines with the landed filings into one clean panel."""
    lines = read_filing_lines(spark, table_path(data_dir, "filing_lines"))
    return merge_exports(filings(spark, data_dir), lines, new_output_dir(spark, "merged"))
