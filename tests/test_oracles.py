"""Every query that SQL can state agrees with DuckDB, on the regular and the odd tables."""

import pytest

from compare import assert_same_rows, duck
from scorewatch.operators import binning, branches, categories, history, kpis, performance, scorecard, selection, stability
from scorewatch.plans import jobs, reports
from scorewatch.plans import queries as q
from scorewatch.sources import deliveries, ingest

CASES = {
    "load_portfolio": (q.load_portfolio, "SELECT * FROM loan_months"),
    "filter_products": (q.filter_products, selection.FILTER_PRODUCTS_SQL),
    "last_n_periods": (q.last_n_periods, selection.LAST_N_PERIODS_SQL),
    "portfolio_slice": (q.portfolio_slice, selection.PORTFOLIO_SLICE_SQL),
    "period_calendar": (q.period_calendar, selection.PERIOD_CALENDAR_SQL),
    "ungraded_loans": (q.ungraded_loans, selection.UNGRADED_LOANS_SQL),
    "unpivot_variables": (q.unpivot_variables, selection.UNPIVOT_VARIABLES_SQL),
    "product_domain": (q.product_domain, selection.PRODUCT_DOMAIN_SQL),
    "model_levels": (q.model_levels, selection.MODEL_LEVELS_SQL),
    "provision": (q.provision, kpis.PROVISION_SQL),
    "monthly_balance": (q.monthly_balance, kpis.MONTHLY_BALANCE_SQL),
    "monthly_sales": (q.monthly_sales, kpis.MONTHLY_SALES_SQL),
    "monthly_provision": (q.monthly_provision, kpis.MONTHLY_PROVISION_SQL),
    "monthly_risk_index": (q.monthly_risk_index, kpis.MONTHLY_RISK_INDEX_SQL),
    "latest_kpis": (q.latest_kpis, kpis.LATEST_KPIS_SQL),
    "balance_by_product": (q.balance_by_product, kpis.BALANCE_BY_PRODUCT_SQL),
    "sales_by_grade": (q.sales_by_grade, kpis.SALES_BY_GRADE_SQL),
    "portfolio_kpi_summary": (q.portfolio_kpi_summary, kpis.PORTFOLIO_KPI_SUMMARY_SQL),
    "calibration_by_grade": (q.calibration_by_grade, kpis.CALIBRATION_BY_GRADE_SQL),
    "default_rate_by_period": (q.default_rate_by_period, kpis.DEFAULT_RATE_BY_PERIOD_SQL),
    "validate_target": (q.validate_target, kpis.VALIDATE_TARGET_SQL),
    "weighted_count": (q.weighted_count, kpis.WEIGHTED_COUNT_SQL),
    "weighted_bad_rate": (q.weighted_bad_rate, kpis.WEIGHTED_BAD_RATE_SQL),
    "quantile_bins": (q.quantile_bins, binning.QUANTILE_BINS_SQL),
    "score_breaks": (q.score_breaks, binning.SCORE_BREAKS_SQL),
    "score_bins": (q.score_bins, binning.SCORE_BINS_SQL),
    "risk_grade": (q.risk_grade, binning.RISK_GRADE_SQL),
    "grade_counts": (q.grade_counts, binning.GRADE_COUNTS_SQL),
    "score_baseline": (q.score_baseline, stability.SCORE_BASELINE_SQL),
    "psi_terms": (q.psi_terms, stability.PSI_TERMS_SQL),
    "score_psi": (q.score_psi, stability.SCORE_PSI_SQL),
    "psi_alerts": (q.psi_alerts, stability.PSI_ALERTS_SQL),
    "score_psi_by_product": (q.score_psi_by_product, stability.SCORE_PSI_BY_PRODUCT_SQL),
    "grade_migration": (q.grade_migration, history.GRADE_MIGRATION_SQL),
    "vintage_default_curves": (q.vintage_default_curves, history.VINTAGE_DEFAULT_CURVES_SQL),
    "restated_portfolio_kpis": (q.restated_portfolio_kpis, history.RESTATED_PORTFOLIO_KPIS_SQL),
    "score_distribution": (q.score_distribution, stability.SCORE_DISTRIBUTION_SQL),
    "bin_share_by_period": (q.bin_share_by_period, stability.BIN_SHARE_BY_PERIOD_SQL),
    "variable_baseline": (q.variable_baseline, stability.VARIABLE_BASELINE_SQL),
    "variables_psi": (q.variables_psi, stability.VARIABLES_PSI_SQL),
    "variable_psi": (q.variable_psi, stability.VARIABLE_PSI_SQL),
    "ks_statistic": (q.ks_statistic, performance.KS_STATISTIC_SQL),
    "auc_statistic": (q.auc_statistic, performance.AUC_STATISTIC_SQL),
    "ks_by_period": (q.ks_by_period, performance.KS_BY_PERIOD_SQL),
    "auc_by_period": (q.auc_by_period, performance.AUC_BY_PERIOD_SQL),
    "discrimination_by_product": (q.discrimination_by_product, performance.DISCRIMINATION_BY_PRODUCT_SQL),
    "champion_challenger": (q.champion_challenger, performance.CHAMPION_CHALLENGER_SQL),
    "roc_curve": (q.roc_curve, performance.ROC_CURVE_SQL),
    "backtest": (q.backtest, performance.BACKTEST_SQL),
    "mature_periods": (q.mature_periods, performance.MATURE_PERIODS_SQL),
    "score_loans": (q.score_loans, scorecard.SCORE_LOANS_SQL),
    "model_monitoring_summary": (q.model_monitoring_summary, reports.MODEL_MONITORING_SUMMARY_SQL),
    "resolve_report_requests": (q.resolve_report_requests, jobs.RESOLVE_REPORT_REQUESTS_SQL),
    "ingest_loan_snapshots": (q.ingest_loan_snapshots, ingest.INGEST_LOAN_SNAPSHOTS_SQL),
    "ingest_applicants": (q.ingest_applicants, ingest.INGEST_APPLICANTS_SQL),
    "delivery_reconciliation": (q.delivery_reconciliation, deliveries.DELIVERY_RECONCILIATION_SQL),
    "harmonise_categories": (q.harmonise_categories, categories.HARMONISE_CATEGORIES_SQL),
    "provision_bridge": (q.provision_bridge, history.PROVISION_BRIDGE_SQL),
    "branch_default_ratio": (q.branch_default_ratio, branches.BRANCH_DEFAULT_RATIO_SQL),
    "behaviour_training_table": (q.behaviour_training_table, history.BEHAVIOUR_TRAINING_TABLE_SQL),
    "profile_columns": (q.profile_columns, kpis.PROFILE_COLUMNS_SQL),
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, cons, name, data):
    fn, sql = CASES[name]
    folder, con = cons[data]
    assert_same_rows(fn(spark, folder), con.execute(sql).df(), tol=1e-9)
