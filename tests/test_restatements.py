"""The restatement log against a plain replay of the filings, for any batch size."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import lenient_date
from ledgerlens.operators import cleaning
from ledgerlens.sources.filings import read_filings
from ledgerlens.streaming.restatements import read_restatement_log, start_restatement_log
from tests.oracle import sf_dir


@pytest.fixture(scope="module")
def arrivals():
    """The filings in order of arrival, cut into files of differing size."""
    table = pq.read_table(f"{sf_dir('sf0.01')}/filings.parquet").sort_by(
        [("loaded_at", "ascending"), ("source_file", "ascending"), ("source_line", "ascending")])
    folder = tempfile.mkdtemp(prefix="arrivals-")
    edges = [0, 10, 2000, 2001, 4500, len(table)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        pq.write_table(table.slice(a, b - a), f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def stream(spark, source, out, files=None):
    start_restatement_log(spark, source, f"{out}/log", f"{out}/checkpoint", files).awaitTermination()
    return read_restatement_log(spark, f"{out}/log")


def replay(spark):
    """One filing after another, against everything that arrived before it."""
    raw = cleaning.filter_standard(read_filings(spark, f"{sf_dir('sf0.01')}/filings.parquet"))
    filings = raw.select("gvkey", "fyear", lenient_date("datadate").alias("date"), "loaded_at", "source_file",
                         "source_line", "at", "niadj").collect()
    latest, log = {}, []
    for f in sorted(filings, key=lambda f: f[3:6]):
        order = (f.date is None, str(f.date), *f[3:6])
        old = latest.get(f[:2])
        if old is None or order > old[0]:
            log.append((f.source_file, f.source_line, f.loaded_at, f.gvkey, f.fyear, "revised" if old else "new",
                        old[1] if old else None, f["at"], old[2] if old else None, f.niadj))
            latest[f[:2]] = (order, f["at"], f.niadj)
    return log


def key(row):
    return row[:2]


def test_any_batches_and_a_restart_give_the_same_log(spark, arrivals):
    want = sorted(replay(spark), key=key)
    whole = stream(spark, arrivals, tempfile.mkdtemp(prefix="log-"))
    assert sorted((tuple(r) for r in whole.collect()), key=key) == want
    # One file at a time, stopped after three files and started again.
    out, staged = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="staged-")
    for i in range(3):
        os.link(f"{arrivals}/{i}.parquet", f"{staged}/{i}.parquet")
    first = [tuple(r) for r in stream(spark, staged, out, 1).collect()]
    for i in range(3, 5):
        os.link(f"{arrivals}/{i}.parquet", f"{staged}/{i}.parquet")
    log = [tuple(r) for r in stream(spark, staged, out, 1).collect()]
    assert sorted(log, key=key) == want and set(first) < set(log)


def test_state_is_looked_up_once_per_firm(spark, arrivals):
    out = tempfile.mkdtemp(prefix="log-")
    query = start_restatement_log(spark, arrivals, f"{out}/log", f"{out}/checkpoint")
    query.awaitTermination()
    kept = sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"])
    log = read_restatement_log(spark, f"{out}/log")
    assert kept == log.select("gvkey").distinct().count() < log.select("gvkey", "fyear").distinct().count()


def test_last_entries_are_the_clean_panel(spark, arrivals):
    log = stream(spark, arrivals, tempfile.mkdtemp(prefix="log-"))
    panel = cleaning.clean(read_filings(spark, f"{sf_dir('sf0.01')}/filings.parquet"))
    clean = {(r.source_file, r.source_line): (r["at"], r.niadj) for r in panel.collect()}
    entries = {(r.source_file, r.source_line): (r.at_after, r.niadj_after) for r in log.collect()}
    assert clean.items() <= entries.items()
    assert log.filter(F.col("change") == "new").count() == len(clean)
