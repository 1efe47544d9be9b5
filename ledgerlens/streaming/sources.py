"""Streaming reads of the landing table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.filings import LANDING_SCHEMA


def stream_path(path: str) -> str:
    """The stream source takes folders and patterns; as a pattern that matches
    only itself, ``path`` may be a single file too, on any storage."""
    if any(ch in path for ch in "*?["):
        return path
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def read_filings_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
