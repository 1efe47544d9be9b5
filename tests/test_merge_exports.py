"""One panel from landed filings and CSV exports with differing headers."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.plans.cleaning_jobs import CLEAN_COLUMNS, filings
from ledgerlens.plans.ingest_jobs import merge_csv_exports, merge_csv_folder, merge_exports
from ledgerlens.sources.csv_export import parse_export_lines
from ledgerlens.sources.filings import FILING_COLUMNS, FILING_LINES_SCHEMA, LANDING_SCHEMA, read_filing_lines
from tests.oracle import sf_dir

STANDARD = {"indfmt": "INDL", "datafmt": "STD", "popsrc": "D", "consol": "C", "at": "10", "niadj": "1",
            "datadate": "2019-12-31", "fyear": "2019"}


def export(name, rows, columns=FILING_COLUMNS, upper=False):
    """Made-up lines of one export file."""
    header = ",".join(columns)
    lines = [header.upper() if upper else header] + [",".join((STANDARD | r).get(c, "") for c in columns) for r in rows]
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def merged(spark, lines, landed=()):
    df = merge_exports(spark.createDataFrame(list(landed), LANDING_SCHEMA),
                       spark.createDataFrame(lines, FILING_LINES_SCHEMA), tempfile.mkdtemp(prefix="merge-") + "/new")
    return {(r.gvkey, r.fyear): r for r in df.collect()}


def test_absent_columns_switch_their_filter_off(spark):
    def without(*names):
        return [c for c in FILING_COLUMNS if c not in names]

    lines = export("all.csv", [{"gvkey": "1"}, {"gvkey": "2", "popsrc": "I"}, {"gvkey": "3", "at": "-1"}])
    lines += export("nopop.csv", [{"gvkey": "4"}, {"gvkey": "5", "indfmt": "FS"}], without("popsrc"))
    lines += export("noat.csv", [{"gvkey": "6", "niadj": ""}, {"gvkey": "7", "consol": "P"}], without("at"))
    lines += export("bad.csv", [{"gvkey": "8"}])[1:] + [("words.csv", 1, "a,b"), ("words.csv", 2, "1,2")]
    assert sorted(merged(spark, lines)) == [("1", 2019), ("4", 2019), ("6", 2019)]


def test_header_case_and_order_do_not_matter(spark):
    rows = [{"gvkey": str(i), "at": str(i + 1), "conm": f"FIRM {i}", "prcc_f": "3.5"} for i in range(5)]
    mixed = random.Random(1).sample(FILING_COLUMNS, len(FILING_COLUMNS))
    assert merged(spark, export("a.csv", rows)) == merged(spark, export("a.csv", rows, mixed, upper=True))


def test_landed_filings_win_ties_but_not_later_dates(spark):
    def landed(gvkey, date):
        row = STANDARD | {"gvkey": gvkey, "datadate": date, "loaded_at": dt.datetime(2020, 1, 1),
                          "source_file": "landing", "source_line": 1, "at": 99.0, "niadj": 1.0, "fyear": 2019}
        return tuple(row.get(f.name) for f in LANDING_SCHEMA)

    rows = merged(spark, export("a.csv", [{"gvkey": "1"}, {"gvkey": "2"}]),
                  [landed("1", "2019-12-31"), landed("2", "2019-06-30")])
    assert rows["1", 2019]["at"] == 99.0 and rows["2", 2019]["at"] == 10.0
    assert rows["2", 2019].loaded_at is None and rows["2", 2019].source_line == 3


def test_given_tables_against_cleaning_each_file(spark):
    """Every file cleaned by the columns it has, then one row per firm-year."""
    data_dir = sf_dir("sf0.01")
    good, _ = parse_export_lines(read_filing_lines(spark, f"{data_dir}/filing_lines.parquet"), absent="absent")
    parts = cleaning.filter_standard(filings(spark, data_dir))
    for absent in [r["absent"] for r in good.select("absent").distinct().collect()]:
        rows = good.filter(F.col("absent") == F.lit(absent).cast("array<string>")).drop("absent", *absent)
        parts = parts.unionByName(cleaning.filter_standard(rows), allowMissingColumns=True)
    want = cleaning.parse_clean_types(cleaning.latest_per_key(
        parts.withColumn("datadate", cleaning.lenient_date("datadate")))).select(*CLEAN_COLUMNS)
    found = merge_csv_exports(spark, data_dir)
    assert found.count() == want.count() > filings(spark, data_dir).select("gvkey").distinct().count()
    assert found.exceptAll(want).count() == 0


def test_folder_of_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, columns in (("a", FILING_COLUMNS), ("b", [c for c in FILING_COLUMNS if c != "popsrc"])):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write("\n".join(line for _, _, line in export(name, [{"gvkey": f"new-{name}"}], columns)))
    panel = merge_csv_folder(spark, sf_dir("sf0.01"), folder, tempfile.mkdtemp(prefix="merge-") + "/new")
    assert panel.filter(F.col("gvkey").startswith("new-")).count() == 2
    assert panel.count() == cleaning.clean(filings(spark, sf_dir("sf0.01"))).count() + 2
