"""CSV export ingest: made-up export lines and the exports in the tables."""

import csv
import math
import tempfile

import pandas as pd
import pytest

from ledgerlens.plans.ingest_jobs import ingest_csv_files
from ledgerlens.sources.csv_export import parse_export_lines
from ledgerlens.sources.filings import AMOUNT_COLUMNS, FILING_COLUMNS
from tests.oracle import sf_dir

HEADER = ",".join(FILING_COLUMNS)


def _line(**vals):
    return ",".join(vals.get(c, "1") for c in FILING_COLUMNS)


def test_made_up_export(spark):
    # Made-up export file: quoted commas, a doubled quote, null tokens, a
    # repeated header, a truncated line, a bad number and a blank line.
    lines = [
        HEADER,
        _line(gvkey="0000001", conm='"ASH, WICK INC"', prcc_f='"3,98"', at="NaN", xint="inf"),
        _line(gvkey="0000002", conm='"SAY ""HI"" CO"', act="NA", che="N/A", rect=""),
        HEADER.upper(),
        "0000003,2019,2019-12-31",
        _line(gvkey="0000004", fyear="20x9"),
        "",
        _line(gvkey="0000002", conm='"SAY ""HI"" CO"', act="NA", che="N/A", rect=""),
    ]
    df = spark.createDataFrame([("a.csv", i + 1, x) for i, x in enumerate(lines)],
                               "source_file string, line_no int, line string")
    good, bad = parse_export_lines(df)
    rows = {r.source_line: r for r in good.collect()}
    assert sorted(rows) == [2, 3, 8]
    assert rows[2].conm == "ASH, WICK INC" and rows[2].prcc_f == "3,98"
    assert rows[2].at is None and rows[2].xint == math.inf
    assert rows[3].conm == 'SAY "HI" CO' and rows[3].act is None and rows[3].rect is None
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {5: "field count", 6: "unparseable fyear"}


def test_files_without_a_usable_header_are_quarantined(spark):
    # Made-up files: broken quoting in the header, no line 1, unknown names, and
    # number forms that only a programming language accepts.
    good_line = _line(gvkey="0000001")
    rows = [("quote.csv", 1, '"gvkey,fyear'), ("quote.csv", 2, good_line), ("late.csv", 2, good_line),
            ("names.csv", 1, "x,y"), ("names.csv", 2, "1,2"),
            ("ok.csv", 1, HEADER), ("ok.csv", 2, _line(at="12d")), ("ok.csv", 3, _line(at="1.5e3"))]
    good, bad = parse_export_lines(spark.createDataFrame(rows, "source_file string, line_no int, line string"))
    assert [(r.source_line, r.at) for r in good.collect()] == [(3, 1500.0)]
    assert sorted((r.source_file, r.line_no, r.reason) for r in bad.collect()) == [
        ("late.csv", 2, "no header line"), ("names.csv", 1, "malformed header"),
        ("names.csv", 2, "malformed header"), ("ok.csv", 2, "unparseable at"),
        ("quote.csv", 1, "malformed header"), ("quote.csv", 2, "malformed header")]


def test_header_subset_and_order(spark):
    cols = [c for c in FILING_COLUMNS if c not in ("popsrc", "ebit")]
    cols[1], cols[2] = cols[2], cols[1]
    hdr = ",".join(c.upper() for c in cols)
    vals = {c: "1" for c in cols}
    vals.update(gvkey="0000009", datadate="2020-12-31", fyear="2020")
    lines = [hdr, ",".join(vals[c] for c in cols)]
    df = spark.createDataFrame([("b.csv", i + 1, x) for i, x in enumerate(lines)],
                               "source_file string, line_no int, line string")
    r = parse_export_lines(df)[0].first()
    assert (r.gvkey, r.fyear, r.datadate, r.popsrc, r.ebit) == ("0000009", 2020, "2020-12-31",
                                                                 None, None)


def _brute_force(path):
    lines = pd.read_parquet(path).sort_values(["source_file", "line_no"])
    out = {}
    for f, g in lines.groupby("source_file"):
        rows = list(g.itertuples(index=False))
        hdr_line = rows[0].line
        hdr = [h.strip().lower() for h in next(csv.reader([hdr_line]))]
        for r in rows[1:]:
            if r.line.strip() == "" or r.line.strip().lower() == hdr_line.strip().lower():
                continue
            try:
                fl = next(csv.reader([r.line], strict=True))
            except csv.Error:
                continue
            if len(fl) != len(hdr):
                continue
            rec, ok = {}, True
            for c in FILING_COLUMNS:
                v = fl[hdr.index(c)] if c in hdr else None
                v = None if v in ("", "NA", "N/A") else v
                if v is not None and c in ("fyear", "ismod"):
                    try:
                        v = int(v.strip())
                    except ValueError:
                        ok = False
                elif v is not None and c in AMOUNT_COLUMNS:
                    try:
                        v = float(v)
                        v = None if math.isnan(v) else v
                    except ValueError:
                        ok = False
                rec[c] = v
            if ok:
                out[(f, r.line_no)] = rec
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_exports_match_brute_force(spark, data):
    from ledgerlens.sources.filings import read_filing_lines
    path = f"{sf_dir(data)}/filing_lines.parquet"
    good, _ = parse_export_lines(read_filing_lines(spark, path))
    got = {(r.source_file, r.source_line): r.asDict() for r in good.collect()}
    exp = _brute_force(path)
    assert set(got) == set(exp)
    for k, rec in exp.items():
        for c in FILING_COLUMNS:
            assert got[k][c] == rec[c], (k, c)


def test_csv_files_are_numbered_across_blocks(spark, tmp_path):
    for name, years in (("a.csv", range(400)), ("b.csv", range(3))):
        (tmp_path / name).write_text("gvkey,fyear,conm\n" + "".join(
            f'{y:07d},{2000 + y},"ASH, {name}"\n' for y in years) + "cut off\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        out = tempfile.mkdtemp(prefix="ledgerlens-csv-")
        ingest_csv_files(spark, str(tmp_path), f"{out}/landing", f"{out}/quarantine")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = spark.read.parquet(f"{out}/landing").collect()
    assert len(rows) == 403
    assert all(r.source_line == int(r.gvkey) + 2 and r.fyear == 2000 + int(r.gvkey)
               and r.conm == "ASH, " + r.source_file[-5:] for r in rows)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert {(r.source_file[-5:], r.line_no, r.reason) for r in bad} == {
        ("a.csv", 402, "field count"), ("b.csv", 5, "field count")}
