"""A rerun of the cleaning job replaces what readers see under the panel's name."""

from ledgerlens.plans import cleaning_jobs


def test_rerun_replaces_the_published_panel(spark, sf001, tmp_path):
    cleaning_jobs.clean_filings(spark, sf001)
    first = spark.table(cleaning_jobs.PANEL_VIEW)
    n_first = first.count()
    fewer = cleaning_jobs.filings(spark, sf001).filter("fyear = 2020")
    fewer.write.parquet(str(tmp_path / "filings.parquet"))
    second = cleaning_jobs.clean_filings(spark, str(tmp_path))
    shown = spark.table(cleaning_jobs.PANEL_VIEW)
    assert shown.dtypes == second.dtypes == first.dtypes
    assert 0 < shown.count() == second.count() < n_first
    assert shown.exceptAll(second).isEmpty()
    assert {r[0] for r in shown.select("fyear").distinct().collect()} == {2020}
