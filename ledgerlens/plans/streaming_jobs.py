"""Streaming jobs run to completion over the landing table (available-now
trigger), returning the tables they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.cleaning_jobs import CLEAN_COLUMNS
from ledgerlens.session import new_output_dir, table_path
from ledgerlens.streaming.clean_panel import read_clean_panel_table, start_clean_panel_stream
from ledgerlens.streaming.live_profile import read_live_profile, start_live_profile
from ledgerlens.streaming.restatements import read_restatement_log, start_restatement_log


def stream_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream-clean")
    q = start_clean_panel_stream(spark, table_path(data_dir, "filings"), f"{out}/panel",
                                 f"{out}/checkpoint")
    q.awaitTermination()
    return read_clean_panel_table(spark, f"{out}/panel", CLEAN_COLUMNS)


def live_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream-profile")
    q = start_live_profile(spark, table_path(data_dir, "filings"), f"{out}/profile",
                           f"{out}/checkpoint")
    q.awaitTermination()
    return read_live_profile(spark, f"{out}/profile")


def stream_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filing that created or revised a firm-year, with the values before
    and after."""
    out = new_output_dir(spark, "restatements")
    q = start_restatement_log(spark, table_path(data_dir, "filings"), f"{out}/log", f"{out}/checkpoint")
    q.awaitTermination()
    return read_restatement_log(spark, f"{out}/log")
