"""Log every filing that creates or revises a firm-year of the clean panel.

Filings arrive as a stream. The state holds the filing that counts as latest so far
of every firm-year, together for all years of a firm, as looking up a state costs far
more than comparing a filing. A filing that comes after it in that order is logged
with the values before and after, and takes its place. The log only grows: each
batch adds files to it, and the checkpoint makes a restart go on where the last
one ended, without losing or repeating an entry.

Within a batch, filings count in the order they were loaded, so the log does not
depend on how the stream is cut into batches. A firm-year may be refiled very often;
filings that can't be logged are dropped before the shuffle and again as they reach
the state, so a task holds the logged ones at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.functions.scalar import lenient_date
from ledgerlens.operators.cleaning import KEY, filter_standard
from ledgerlens.session import ship_library
from ledgerlens.streaming.sources import read_filings_stream

# A missing date counts as later than any other.
NO_DATE = 2 ** 31 - 1
# Spark reads a NaN in a pandas result as null.
NAN = float("nan")
ARRIVAL = ["loaded", "source_file", "source_line"]
FILING = ["day", *ARRIVAL, "at", "niadj"]
FILING_TYPES = "day int, loaded long, source_file string, source_line int, at double, niadj double"
LATEST_TYPES = ("fyear array<int>, day array<int>, loaded array<long>, source_file array<string>, "
                "source_line array<int>, at array<double>, niadj array<double>")
LOGGED = f"gvkey string, fyear int, {FILING_TYPES}, at_before double, niadj_before double, change string"
LOG_COLUMNS = ["source_file", "source_line", "loaded_at", "gvkey", "fyear", "change", "at_before", "at_after",
               "niadj_before", "niadj_after"]


def rising(filings: Iterable[tuple]) -> list[tuple]:
    """Of the filings of one firm-year, in order of arrival, those that count as
    later than all before them."""
    kept = []
    for filing in sorted(filings, key=lambda f: f[1:4]):
        if not kept or filing[:4] > kept[-1][:4]:
            kept.append(filing)
    return kept


def drop_outdated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leave out filings that are outdated by one of the same rows loaded before."""
    for rows in batches:
        rows = rows.sort_values(ARRIVAL)
        yield rows[rows["day"] == rows.groupby(KEY, dropna=False)["day"].cummax()]


def log_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The entries of one firm. Its state holds a column per item of the latest
    filings, one of each fiscal year."""
    latest = {year: tuple(filing) for year, *filing in zip(*state.get)} if state.exists else {}
    found: dict[int | None, list[tuple]] = {}
    for rows in batches:
        for year, *filing in zip(*[rows[c].tolist() for c in ["fyear", *FILING]]):
            found.setdefault(None if pd.isna(year) else int(year), []).append(tuple(filing))
        found = {year: rising(filings) for year, filings in found.items()}
    log = []
    for year, filings in found.items():
        for filing in filings:
            old = latest.get(year)
            if old is None or filing[:4] > old[:4]:
                before = (NAN, NAN, "new") if old is None else (*old[4:], "revised")
                log.append((key[0], year, *filing, *before))
                latest[year] = filing
    if log:
        state.update(tuple(list(c) for c in zip(*[(year, *filing) for year, filing in latest.items()])))
        entries = dict(zip([*KEY, *FILING, "at_before", "niadj_before", "change"], zip(*log)))
        yield pd.DataFrame(entries | {"fyear": pd.array(entries["fyear"], "Int32")}, copy=False)


def changes(filings: DataFrame) -> DataFrame:
    """The log entries of a stream of raw filings."""
    ship_library(filings.sparkSession)
    day = F.coalesce(F.unix_date(lenient_date("datadate")), F.lit(NO_DATE))
    rows = filter_standard(filings).select(
        *KEY, day.alias("day"), F.unix_micros("loaded_at").alias("loaded"), "source_file", "source_line", "at", "niadj")
    logged = rows.mapInPandas(drop_outdated, rows.schema).groupBy("gvkey").applyInPandasWithState(
        log_changes, LOGGED, LATEST_TYPES, "append", GroupStateTimeout.NoTimeout)
    return logged.select(
        "source_file", "source_line", F.timestamp_micros("loaded").alias("loaded_at"), *KEY, "change", "at_before",
        F.col("at").alias("at_after"), "niadj_before", F.col("niadj").alias("niadj_after"))


def start_restatement_log(spark: SparkSession, source: str, log: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the changes that new files under ``source`` bring to the log."""
    writer = (changes(read_filings_stream(spark, source, max_files_per_trigger))
              .writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(log)


def read_restatement_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log).select(*LOG_COLUMNS)
