"""Each query against its reference SQL run in DuckDB over the same tables."""

import pytest

from ledgerlens.plans import cleaning_jobs as cj
from ledgerlens.plans import evaluation_jobs as ej
from ledgerlens.plans import feature_jobs as fj
from ledgerlens.plans import missingness_jobs as mj
from ledgerlens.plans import profiling_jobs as pj
from ledgerlens.plans import split_jobs as sj
from ledgerlens.plans import streaming_jobs as st
from tests.oracle import assert_same, sf_dir

GK = ["gvkey", "fyear"]

CASES = [
    (cj.clean_filings, cj.CLEAN_FILINGS_SQL, GK),
    (cj.cleaning_funnel, cj.CLEANING_FUNNEL_SQL, ["step_no"]),
    (cj.duplicate_key_report, cj.DUPLICATE_KEY_REPORT_SQL, None),
    (cj.drop_reason_audit, cj.DROP_REASON_AUDIT_SQL, None),
    (cj.currency_check, cj.CURRENCY_CHECK_SQL, ["curcd"]),
    (cj.text_column_audit, cj.TEXT_COLUMN_AUDIT_SQL, ["column", "rank"]),
    (cj.panel_frequency_check, cj.PANEL_FREQUENCY_CHECK_SQL, ["rank"]),
    (cj.restatement_report, cj.RESTATEMENT_REPORT_SQL, GK),
    (fj.liquidity_ratios, fj.LIQUIDITY_RATIOS_SQL, GK),
    (fj.leverage_ratios, fj.LEVERAGE_RATIOS_SQL, GK),
    (fj.profitability_ratios, fj.PROFITABILITY_RATIOS_SQL, GK),
    (fj.efficiency_ratios, fj.EFFICIENCY_RATIOS_SQL, GK),
    (fj.dynamics_features, fj.DYNAMICS_FEATURES_SQL, GK),
    (fj.raw_previous_row_lags, fj.RAW_PREVIOUS_ROW_LAGS_SQL, GK),
    (fj.two_year_averages, fj.TWO_YEAR_AVERAGES_SQL, GK),
    (fj.next_roa_label, fj.NEXT_ROA_LABEL_SQL, GK),
    (fj.roa_improvement_share_by_year, fj.ROA_IMPROVEMENT_SHARE_BY_YEAR_SQL, ["fyear"]),
    (fj.label_attrition_by_year, fj.LABEL_ATTRITION_BY_YEAR_SQL, ["fyear"]),
    (fj.panel_gap_report, fj.PANEL_GAP_REPORT_SQL, ["gvkey"]),
    (fj.build_features, fj.FEATURE_TABLE_SQL, GK),
    (fj.feature_table_by_year, fj.FEATURE_TABLE_SQL, GK),
    (pj.feature_describe, pj.FEATURE_DESCRIBE_SQL, ["feature"]),
    (pj.column_stats, pj.COLUMN_STATS_SQL, ["column"]),
    (pj.tail_summary, pj.TAIL_SUMMARY_SQL, ["feature"]),
    (pj.detailed_summary, pj.DETAILED_SUMMARY_SQL, ["feature"]),
    (pj.class_balance, pj.CLASS_BALANCE_SQL, ["target"]),
    (pj.feature_missing_share_by_year, pj.FEATURE_MISSING_SHARE_BY_YEAR_SQL, ["fyear", "feature"]),
    (pj.missing_share_ranking, pj.MISSING_SHARE_RANKING_SQL, ["column"]),
    (pj.labelled_profile, pj.LABELLED_PROFILE_SQL, ["column"]),
    (pj.named_variable_summary, pj.NAMED_VARIABLE_SUMMARY_SQL, ["variable"]),
    (pj.numeric_tail_summary, pj.NUMERIC_TAIL_SUMMARY_SQL, ["feature"]),
    (ej.confusion_metrics, ej.CONFUSION_METRICS_SQL, None),
    (ej.roc_auc, ej.ROC_AUC_SQL, None),
    (ej.average_precision, ej.AVERAGE_PRECISION_SQL, None),
    (ej.threshold_sweep, ej.THRESHOLD_SWEEP_SQL, ["grid_index"]),
    (ej.best_threshold, ej.BEST_THRESHOLD_SQL, ["criterion"]),
    (ej.metrics_by_year, ej.METRICS_BY_YEAR_SQL, ["fyear"]),
    (sj.temporal_holdout, sj.TEMPORAL_HOLDOUT_SQL, ["fyear"]),
    (sj.walkforward_folds, sj.WALKFORWARD_FOLDS_SQL, ["fold", "fyear"]),
    (sj.fold_class_balance, sj.FOLD_CLASS_BALANCE_SQL, ["split", "role"]),
    (sj.sample_weights, sj.SAMPLE_WEIGHTS_SQL, ["split"]),
    (sj.class_weights, sj.CLASS_WEIGHTS_SQL, ["split", "target"]),
    (sj.preprocessing_stats, sj.PREPROCESSING_STATS_SQL, ["split", "feature"]),
    (sj.feature_selection_by_groups, sj.FEATURE_SELECTION_BY_GROUPS_SQL, GK),
    (mj.missing_vs_observed_means, mj.MISSING_VS_OBSERVED_MEANS_SQL, ["feature"]),
    (mj.missingness_patterns, mj.MISSINGNESS_PATTERNS_SQL, ["pattern"]),
    (st.stream_clean_panel, cj.CLEAN_FILINGS_SQL, GK),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data, fn, sql, key):
    d = sf_dir(data)
    assert_same(fn(spark, d), sql, d, key, rel=1e-7, abs_=1e-9)


def test_design_matrix_matches_reference_sql(spark):
    d = sf_dir("sf0.01")
    assert_same(sj.preprocessed_design_matrix(spark, d), sj.PREPROCESSED_DESIGN_MATRIX_SQL, d,
                ["split", "gvkey", "fyear"], rel=1e-7, abs_=1e-9)
