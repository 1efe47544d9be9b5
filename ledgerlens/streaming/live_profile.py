"""Continuously maintained profile of the amount columns of the filings
stream: approximate median, mean, sample std and missing share of every
column over all rows received so far. State is one mergeable sketch and a
few moments per column. After each batch the whole profile is written as
that batch's version of the table; readers take the newest version, so
earlier versions are never deleted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalar import finite_or_null
from ledgerlens.operators.profiling import APPROX_ACCURACY
from ledgerlens.sources.filings import AMOUNT_COLUMNS
from ledgerlens.streaming.sources import read_filings_stream


def profile_aggregate(raw: DataFrame, cols=AMOUNT_COLUMNS) -> DataFrame:
    """Per column, over all rows: NaN and infinities count as missing."""
    long = raw.select(*[finite_or_null(c).alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value")
    v = F.col("value")
    return long.groupBy("column").agg(
        F.percentile_approx(v, 0.5, APPROX_ACCURACY).alias("median"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.count_if(v.isNull()).alias("n_missing"),
        (100.0 * F.count_if(v.isNull()) / F.count(F.lit(1))).alias("pct_missing"))


def start_live_profile(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    agg = profile_aggregate(read_filings_stream(spark, source, max_files_per_trigger))

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.coalesce(1).write.mode("errorifexists").parquet(
            f"{table}/batch_id={batch_id}/attempt={attempt}")

    writer = (agg.writeStream.outputMode("complete").foreachBatch(rewrite)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_live_profile(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the profile table."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    latest = versions.join(newest, "batch_id", "left_semi")
    # Attempts of one batch are identical; keep one row per column.
    return (latest.groupBy("column").agg(F.max_by(F.struct(
        "median", "mean", "std", "n_missing", "pct_missing"), F.col("attempt")).alias("r"))
        .select("column", "r.*"))
