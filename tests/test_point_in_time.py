"""Point-in-time features against filtering the filings by hand, year by year."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, panel, ratios
from ledgerlens.operators.point_in_time import point_in_time_features
from ledgerlens.operators.ratios import FEATURE_NAMES
from ledgerlens.sources.filings import LANDING_SCHEMA, read_filings
from tests.oracle import sf_dir


def by_key(df):
    return {(r["gvkey"], r["fyear"]): r for r in df.collect()}


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def known_before(filings, year):
    """The clean panel of what was loaded before 1 January of ``year``, UTC."""
    return cleaning.clean(filings.filter(F.col("loaded_at") < F.to_timestamp(F.lit(f"{year}-01-01 00:00:00+00:00"))))


def test_equals_filtering_by_hand(spark):
    filings = read_filings(spark, f"{sf_dir('sf0.01')}/filings.parquet")
    found = by_key(point_in_time_features(filings))
    years = sorted({y for _, y in found})
    n = 0
    for year in years:
        features = by_key(ratios.ratio_table(known_before(filings, year + 2)).filter(F.col("fyear") == year))
        labels = by_key(panel.next_roa_label(known_before(filings, year + 3)).filter(F.col("fyear") == year))
        want = {k for k in features.keys() & labels.keys() if None not in k}
        assert want == {k for k in found if k[1] == year}
        for k in want:
            assert found[k]["target"] == labels[k]["target"]
            assert all(same(found[k][f], features[k][f]) for f in FEATURE_NAMES), k
        n += len(want)
    assert n == len(found) > 1000


def filing(gvkey, fyear, loaded, at, niadj, **more):
    """A made-up standard filing."""
    row = {"gvkey": gvkey, "fyear": fyear, "datadate": f"{fyear}-12-31", "indfmt": "INDL", "datafmt": "STD",
           "popsrc": "D", "consol": "C", "at": at, "niadj": niadj, "loaded_at": loaded,
           "source_file": f"{loaded:%Y%m%d}", "source_line": 2}
    return tuple((row | more).get(f.name) for f in LANDING_SCHEMA)


def day(year, month=3, d=1):
    return dt.datetime(year, month, d, tzinfo=dt.timezone.utc)


BASE = [filing("1", 2015, day(2016), 100.0, 10.0), filing("1", 2016, day(2017), 100.0, 20.0),
        filing("1", 2017, day(2018), 100.0, 5.0)]


def table(spark, rows):
    return by_key(point_in_time_features(spark.createDataFrame(rows, LANDING_SCHEMA)))


def test_without_late_filings_it_is_the_plain_label(spark):
    found = table(spark, BASE)
    assert {k: (r["target"], r["roa"], r["roa_lag1"]) for k, r in found.items()} == {
        ("1", 2015): (1, 0.1, None), ("1", 2016): (0, 0.2, 0.1)}


def test_late_revisions_change_nothing(spark):
    plain = table(spark, BASE)
    # Loaded two years on: the features keep the old value, the label sees the new one.
    revised = table(spark, BASE + [filing("1", 2015, day(2017), 100.0, 50.0)])
    assert revised["1", 2015]["roa"] == 0.1 and revised["1", 2015]["target"] == 0
    assert revised["1", 2016]["roa_lag1"] == 0.5
    # Loaded three years on, at the first moment past the cut-off: no trace.
    assert table(spark, BASE + [filing("1", 2015, day(2018, 1), 100.0, 50.0)]) == plain
    just_before = day(2018, 1) - dt.timedelta(microseconds=1)
    assert table(spark, BASE + [filing("1", 2015, just_before, 100.0, 50.0)]) != plain


def test_firm_year_filed_too_late_is_absent_but_can_be_looked_back_on(spark):
    late = [filing("2", 2015, day(2017), 100.0, 10.0), filing("2", 2016, day(2017), 100.0, 20.0),
            filing("2", 2017, day(2018), 100.0, 30.0)]
    found = table(spark, late + [filing(None, 2015, day(2016), 1.0, 1.0), filing("3", None, day(2016), 1.0, 1.0,
                                                                                datadate=None)])
    assert found.keys() == {("2", 2016)} and found["2", 2016]["roa_lag1"] == 0.1
    assert table(spark, []) == {}
