"""Small hand-worked inputs whose results follow from the rules."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, missingness, ratios
from ledgerlens.sources.filings import LANDING_SCHEMA

# Made-up filings covering rejected codes, bad values, revisions and gaps.
RAW = [
    (1, "1", 2018, "2018-12-31", "INDL", "STD", "D", "C", 100, 10, "1,5"),
    (2, "1", 2018, "2018-12-31", "FS", "STD", "D", "C", 100, 10, "1.5"),
    (3, "1", 2019, "2019-06-30", "INDL", "STD", "D", "C", 150, 1, "2"),
    (4, "1", 2019, "2019-12-31", "INDL", "STD", "D", "C", 200, -10, "abc"),
    (5, "1", 2020, "2020-12-31", "INDL", "STD", "D", "C", 250, 25, "3"),
    (6, "1", 2022, "2022-12-31", "INDL", "STD", "D", "C", 300, 30, "4"),
    (7, "1", 2023, "2023-12-31", "INDL", "STD", "D", "C", 400, 40, "5"),
    (8, "2", 2019, "2019-12-31", "INDL", "SUMM", "D", "C", 50, 5, "1"),
    (9, "2", 2019, "2019-12-31", "INDL", "STD", "I", "C", 50, 5, "1"),
    (10, "2", 2019, "2019-12-31", "INDL", "STD", "D", "P", 50, 5, "1"),
    (11, "2", 2020, "2020-12-31", "INDL", "STD", "D", "C", 0, 5, "1"),
    (12, "2", 2021, "2021-12-31", "INDL", "STD", "D", "C", 50, None, "1"),
    (13, "3", 2019, "bad", "INDL", "STD", "D", "C", 70, 7, "1"),
    (14, "3", 2019, "2019-12-31", "INDL", "STD", "D", "C", 80, 8, "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    names = [f.name for f in LANDING_SCHEMA.fields]
    rows = []
    for rid, gv, fy, dd, i, d, p, c, at, ni, pr in RAW:
        rec = dict.fromkeys(names)
        rec.update(gvkey=gv, fyear=fy, datadate=dd, indfmt=i, datafmt=d, popsrc=p, consol=c,
                   at=float(at), niadj=None if ni is None else float(ni), prcc_f=pr,
                   loaded_at=datetime.datetime(2024, 1, 1), source_file="f.csv",
                   source_line=rid)
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_funnel_counts(raw):
    got = [(r.step, r.rows_in, r.rows_out) for r in
           cleaning.cleaning_funnel(raw).orderBy("step_no").collect()]
    outs = [r[2] for r in got]
    assert [got[0][1]] + outs == [14, 13, 12, 11, 10, 8, 6]
    assert all(got[i][1] == got[i - 1][2] for i in range(1, len(got)))


def test_survivors_and_repairs(raw):
    clean = {r.source_line: r for r in cleaning.clean(raw).collect()}
    assert sorted(clean) == [1, 4, 5, 6, 7, 13]
    assert clean[1].prcc_f == 1.5
    assert clean[4].prcc_f is None
    assert clean[13].datadate is None


def test_labels_and_dynamics(raw):
    ft = {(r.gvkey, r.fyear): r for r in ratios.build_features(cleaning.clean(raw)).collect()}
    assert sorted(ft) == [("1", 2018), ("1", 2019), ("1", 2022)]
    a, b, c = ft[("1", 2018)], ft[("1", 2019)], ft[("1", 2022)]
    assert (a.roa, a.roa_lag1, a.asset_growth, a.target) == (0.1, None, None, 0)
    assert b.roa == pytest.approx(-0.05) and b.roa_lag1 == pytest.approx(0.1)
    assert b.asset_growth == pytest.approx(1.0) and b.ni_growth == pytest.approx(-2.0)
    assert b.target == 1
    assert (c.roa, c.roa_lag1, c.target) == (0.1, None, 0)


SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.2, 0)]


def _brute_auc_ap(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y != 1]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    ap = 0.0
    for s in sorted({p for p, _ in rows}, reverse=True):
        at = [y for p, y in rows if p == s]
        above = [y for p, y in rows if p >= s]
        ap += at.count(1) / len(pos) * above.count(1) / len(above)
    return pairs / (len(pos) * len(neg)), ap


def test_littles_statistic(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, None), (6.0, None), (None, 9.0), (None, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    pats = {r.pattern: r.n_rows for r in missingness.missingness_patterns(df, ["x", "y"]).collect()}
    assert pats == {"00": 2, "01": 2, "10": 1, "11": 1}
    r = missingness.littles_test(df, ["x", "y"]).first()
    assert r.statistic == pytest.approx(27 / 14 + 24 / 13)
    assert r.df == 2
    assert r.p == pytest.approx(math.exp(-r.statistic / 2), rel=1e-9)
    assert r.reject is False


def test_date_and_price_parsing(spark):
    from ledgerlens.functions.scalar import decimal_comma_double, lenient_date
    df = spark.createDataFrame([("2020-1-5", "3,98"), ("2019-02-30", "1.234,50"),
                                ("31/12/2020", "NA"), ("00000000", "0,0001"), (None, None)],
                               "d string, p string")
    out = df.select(lenient_date("d").alias("d"), decimal_comma_double("p").alias("p")).collect()
    assert out[0].d == datetime.date(2020, 1, 5) and out[0].p == 3.98
    assert out[1].d is None and out[1].p is None
    assert out[2].d is None and out[2].p is None
    assert out[3].d is None and out[3].p == 0.0001
    assert out[4].d is None and out[4].p is None


def test_null_keys_get_no_lag(spark):
    from ledgerlens.operators import panel
    rows = [(None, 2019, 1.0), (None, 2020, 2.0), ("a", None, 3.0), ("a", 2019, 4.0),
            ("a", 2020, 5.0)]
    df = spark.createDataFrame(rows, "gvkey string, fyear int, at double")
    got = {(r.gvkey, r.fyear): r for r in panel.raw_previous_row_lags(df, ["at"]).collect()}
    assert got[(None, 2020)].at_lag1 is None
    assert got[("a", None)].at_lag1 is None
    assert got[("a", 2019)].at_lag1 is None
    assert got[("a", 2020)].at_lag1 == 4.0 and got[("a", 2020)].fyear_lag1 == 2019
    lab = {(r.gvkey, r.fyear) for r in panel.label_next_increase(
        df.withColumn("niadj", F.lit(1.0))).collect()}
    assert lab == {("a", 2019)}
