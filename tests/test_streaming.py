"""Streaming jobs: restart safety and agreement with the batch jobs."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import cleaning, profiling
from ledgerlens.plans.cleaning_jobs import CLEAN_COLUMNS
from ledgerlens.sources.filings import read_filings
from ledgerlens.streaming.clean_panel import (read_clean_panel_table, start_clean_panel_stream)
from ledgerlens.streaming.live_profile import read_live_profile, start_live_profile
from tests.oracle import sf_dir


@pytest.fixture(scope="module")
def landing():
    """The sf0.01 filings split into landing files by load day."""
    src = os.path.join(sf_dir("sf0.01"), "filings.parquet")
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="landing-")
    days = sorted(set(table.column("source_file").to_pylist()))
    for i in range(6):
        chunk = pa.array(days[i::6])
        part = table.filter(pc.is_in(table.column("source_file"), value_set=chunk))
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder, src


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_stream_survives_restart(spark, landing):
    folder, src = landing
    out = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(out, "incoming")
    os.makedirs(staged)
    files = sorted(os.listdir(folder))
    # First run sees half of the files, then stops; the restart sees all.
    for name in files[:3]:
        os.link(os.path.join(folder, name), os.path.join(staged, name))
    q = start_clean_panel_stream(spark, staged, f"{out}/panel", f"{out}/ckpt",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    for name in files[3:]:
        os.link(os.path.join(folder, name), os.path.join(staged, name))
    q = start_clean_panel_stream(spark, staged, f"{out}/panel", f"{out}/ckpt",
                                 max_files_per_trigger=2)
    q.awaitTermination()
    streamed = read_clean_panel_table(spark, f"{out}/panel", CLEAN_COLUMNS)
    batch = cleaning.clean(read_filings(spark, src))
    assert _rows(streamed) == _rows(batch)


def test_replayed_batch_is_not_duplicated(spark, landing):
    folder, src = landing
    out = tempfile.mkdtemp(prefix="stream-")
    q = start_clean_panel_stream(spark, folder, f"{out}/panel", f"{out}/ckpt")
    q.awaitTermination()
    first = _rows(read_clean_panel_table(spark, f"{out}/panel", CLEAN_COLUMNS))
    # Restarting with nothing new leaves the table unchanged.
    q = start_clean_panel_stream(spark, folder, f"{out}/panel", f"{out}/ckpt")
    q.awaitTermination()
    assert _rows(read_clean_panel_table(spark, f"{out}/panel", CLEAN_COLUMNS)) == first


def test_live_profile_agrees_with_batch_profile(spark, landing):
    folder, src = landing
    out = tempfile.mkdtemp(prefix="profile-")
    q = start_live_profile(spark, folder, f"{out}/profile", f"{out}/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    live = {r.column: r for r in read_live_profile(spark, f"{out}/profile").collect()}
    raw = read_filings(spark, src)
    from ledgerlens.functions.scalar import finite_or_null
    from ledgerlens.sources.filings import AMOUNT_COLUMNS
    finite = raw.select(*[finite_or_null(c).alias(c) for c in AMOUNT_COLUMNS])
    exact = {r.column: r for r in profiling.column_profile(finite, AMOUNT_COLUMNS).collect()}
    assert set(live) == set(AMOUNT_COLUMNS)
    for c in AMOUNT_COLUMNS:
        a, b = live[c], exact[c]
        assert a.n_missing == b.n_missing
        assert a.mean == pytest.approx(b.mean, rel=1e-9)
        assert a.std == pytest.approx(b.std, rel=1e-9)
        vals = sorted(v[0] for v in finite.select(c).dropna().collect())
        n = len(vals)
        lo = vals[max(0, int(0.49 * n) - 1)]
        hi = vals[min(n - 1, int(0.51 * n) + 1)]
        assert lo <= a.median <= hi
