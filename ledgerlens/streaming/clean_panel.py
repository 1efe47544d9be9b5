"""Keep the clean panel current from the filings landing stream.

Arriving rows are filtered and typed as in the batch cleaning job, then
reduced per firm-year by a streaming aggregation whose state holds the
current best row of every firm-year (``max_by`` over the same order as the
batch job: latest date with a missing date latest, then arrival). No
watermark is set, so a late row always competes with the stored one.

Each micro-batch emits the firm-years whose best row changed; the sink
writes them as a new attempt folder of that batch's update set. A batch
replayed after a restart yields the same rows (the state is restored from
the checkpoint), so attempts of one batch agree, nothing is deleted, and an
interrupted attempt leaves only uncommitted temporary files that readers
skip. The panel is the newest update of every firm-year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.cleaning import ARRIVAL_ORDER, KEY, filter_standard, parse_clean_types
from ledgerlens.functions.scalar import lenient_date
from ledgerlens.streaming.sources import read_filings_stream


def start_clean_panel_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    raw = read_filings_stream(spark, source, max_files_per_trigger)
    typed = parse_clean_types(filter_standard(raw).withColumn("datadate", lenient_date("datadate")))
    cols = typed.columns
    order = F.struct(F.col("datadate").isNull(), F.col("datadate"),
                     *[F.col(c) for c in ARRIVAL_ORDER])
    best = typed.groupBy(*KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")).select("_row.*")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (batch.write.mode("errorifexists")
         .parquet(f"{table}/updates/batch_id={batch_id}/attempt={attempt}"))

    writer = (best.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_panel_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The current panel: the newest update of every firm-year."""
    updates = spark.read.option("basePath", f"{table}/updates").parquet(f"{table}/updates")
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return updates.groupBy(*KEY).agg(newest.alias("_row")).select("_row.*")
