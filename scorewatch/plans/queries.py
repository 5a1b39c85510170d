"""Ready-made queries over a folder of input tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (loan_months, applicants, scenarios, scorecard_terms,
report_requests). Reports use the whole portfolio (all products and periods)
and score1 unless a function says otherwise; the classes and functions of
:mod:`scorewatch.plans.reports` and :mod:`scorewatch.operators` take the
parameters explicitly. Jobs that write tables put them below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch import config
from scorewatch.operators import (
    binning,
    branches,
    categories,
    history,
    kpis,
    losses,
    performance,
    sampling,
    screening,
    selection,
    stability,
    subset,
)
from scorewatch.operators.scorecard import (
    fit_scorecard as _fit,
    load_scorecards,
    quantile_bin_inputs,
    score_loans as _score_loans,
    terms_frame,
)
from scorewatch.plans import jobs
from scorewatch.plans.reports import Monitor
from scorewatch.session import checkpoint_root
from scorewatch.sources import catalog, deliveries, export, ingest, registry
from scorewatch.sources.tables import read_version, write_version

SEED = 42
DEFAULT_VARIABLE = "age"
# Weights of the four product lines when rows are assigned at random: sqrt(4), sqrt(3), sqrt(2) and 1.
PRODUCT_WEIGHTS = {"consumer": 4**0.5, "card": 3**0.5, "auto": 2**0.5, "sme": 1.0}


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _panel(spark, data_dir) -> DataFrame:
    return catalog.load_portfolio(spark, _path(data_dir, "loan_months"))


def _applicants(spark, data_dir) -> DataFrame:
    return catalog.load_applicants(spark, _path(data_dir, "applicants"))


def _scenarios(spark, data_dir) -> DataFrame:
    return catalog.load_scenarios(spark, _path(data_dir, "scenarios"))


def _terms(spark, data_dir) -> DataFrame:
    return catalog.load_scorecard_terms(spark, _path(data_dir, "scorecard_terms"))


def _requests(spark, data_dir) -> DataFrame:
    return catalog.load_report_requests(spark, _path(data_dir, "report_requests"))


def _monitor(spark, data_dir, with_terms=False) -> Monitor:
    return Monitor(_panel(spark, data_dir), _terms(spark, data_dir) if with_terms else None)


def output_root(spark: SparkSession, name: str) -> str:
    """Folder for a query's written tables, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/scorewatch/{name}"


# -- sources ------------------------------------------------------------------


def load_portfolio(spark, data_dir):
    return _panel(spark, data_dir)


def export_report(spark, data_dir, fmt: str = "csv"):
    return export.export_report(_panel(spark, data_dir), output_root(spark, "export_report"), fmt)


def scorecard_roundtrip(spark, data_dir):
    return registry.scorecard_roundtrip(spark, _terms(spark, data_dir), output_root(spark, "scorecard_terms"))


def ingest_loan_snapshots(spark, data_dir):
    res = ingest.ingest_loan_snapshots(spark, _path(data_dir, "loan_months"), output_root(spark, "loan_panel"))
    return res.table


def ingest_applicants(spark, data_dir):
    res = ingest.ingest_applicants(spark, _path(data_dir, "applicants"), output_root(spark, "applicants"))
    return res.table


def delivery_reconciliation(spark, data_dir):
    return deliveries.delivery_reconciliation(_panel(spark, data_dir))


def harmonise_categories(spark, data_dir):
    """The panel with one spelling per category, written by period and read back."""
    panel = _panel(spark, data_dir)
    path = write_version(categories.harmonise_categories(panel), output_root(spark, "harmonised_panel"), ["period"])
    return read_version(spark, path, panel.schema)


# -- selection ------------------------------------------------------------------


def filter_products(spark, data_dir):
    return selection.filter_products(_panel(spark, data_dir), ["consumer", "card"])


def last_n_periods(spark, data_dir):
    return selection.last_n_periods(_panel(spark, data_dir), 12)


def portfolio_slice(spark, data_dir):
    return _monitor(spark, data_dir).slice(None, None, "score1")


def period_calendar(spark, data_dir):
    return selection.period_calendar(_panel(spark, data_dir))


def ungraded_loans(spark, data_dir):
    return selection.ungraded_loans(_monitor(spark, data_dir).portfolio)


def _stored_columns(spark, data_dir) -> list[str]:
    """Column names of the stored loan panel (read from the file footers)."""
    return spark.read.parquet(_path(data_dir, "loan_months")).columns


def score_columns(spark, data_dir):
    return selection.score_columns(spark, spark.read.parquet(_path(data_dir, "loan_months")))


def unpivot_variables(spark, data_dir):
    return selection.unpivot_variables(_panel(spark, data_dir))


def product_domain(spark, data_dir):
    return selection.product_domain(_panel(spark, data_dir))


def model_levels(spark, data_dir):
    t = _terms(spark, data_dir).where(F.col("variable") != "(intercept)")
    kind = F.when(F.col("low").isNotNull() & F.col("high").isNotNull(), "binned").otherwise("categorical")
    return t.select("model", "variable", "level", kind.alias("kind")).distinct()


# -- counts and portfolio figures ------------------------------------------------


def default_rate_by_period(spark, data_dir):
    return kpis.default_rate_by_period(_panel(spark, data_dir), "score1")


def grade_counts(spark, data_dir):
    return _monitor(spark, data_dir).grade_counts()


def weighted_count(spark, data_dir):
    return kpis.weighted_count(_scenarios(spark, data_dir))


def weighted_bad_rate(spark, data_dir):
    return kpis.weighted_bad_rate(_scenarios(spark, data_dir))


def profile_columns(spark, data_dir):
    return kpis.profile_columns(_panel(spark, data_dir))


def validate_target(spark, data_dir):
    return kpis.validate_target(_panel(spark, data_dir))


def provision(spark, data_dir):
    return kpis.provision(_panel(spark, data_dir))


def monthly_balance(spark, data_dir):
    return _monitor(spark, data_dir).monthly_balance()


def monthly_sales(spark, data_dir):
    return _monitor(spark, data_dir).monthly_sales()


def monthly_provision(spark, data_dir):
    return _monitor(spark, data_dir).monthly_provision()


def monthly_risk_index(spark, data_dir):
    return _monitor(spark, data_dir).monthly_risk_index()


def latest_kpis(spark, data_dir):
    return _monitor(spark, data_dir).latest_kpis()


def balance_by_product(spark, data_dir):
    return _monitor(spark, data_dir).balance_by_product()


def sales_by_grade(spark, data_dir):
    return _monitor(spark, data_dir).sales_by_grade()


def portfolio_kpi_summary(spark, data_dir):
    return kpis.portfolio_kpi_summary(_panel(spark, data_dir))


def calibration_by_grade(spark, data_dir):
    return _monitor(spark, data_dir).calibration_by_grade()


# -- model performance -------------------------------------------------------------


def ks_statistic(spark, data_dir):
    return performance.ks_statistic(_panel(spark, data_dir), config.MODELS)


def auc_statistic(spark, data_dir):
    return performance.auc_statistic(_panel(spark, data_dir), config.MODELS)


def roc_curve(spark, data_dir):
    return performance.roc_curve(_panel(spark, data_dir), "score1")


def ks_by_period(spark, data_dir):
    return _monitor(spark, data_dir).ks_by_period()


def auc_by_period(spark, data_dir):
    return _monitor(spark, data_dir).auc_by_period()


def backtest(spark, data_dir):
    return _monitor(spark, data_dir).backtest()


def mature_periods(spark, data_dir):
    return _monitor(spark, data_dir).mature_periods()


def discrimination_by_product(spark, data_dir):
    return _monitor(spark, data_dir).discrimination_by_product()


def champion_challenger(spark, data_dir):
    return _monitor(spark, data_dir).champion_challenger()


def screen_predictors(spark, data_dir):
    return screening.screen_predictors(_panel(spark, data_dir))


# -- loans over time ---------------------------------------------------------------


def grade_migration(spark, data_dir):
    return history.grade_migration(_panel(spark, data_dir), _monitor(spark, data_dir).grade())


def vintage_default_curves(spark, data_dir):
    return history.vintage_default_curves(_panel(spark, data_dir))


def restated_portfolio_kpis(spark, data_dir):
    return history.restated_portfolio_kpis(_panel(spark, data_dir))


def provision_bridge(spark, data_dir):
    return history.provision_bridge(_panel(spark, data_dir))


def branch_default_ratio(spark, data_dir):
    return branches.branch_default_ratio(_panel(spark, data_dir), _monitor(spark, data_dir).grade())


def behaviour_training_table(spark, data_dir):
    """Training rows of a behavioural scorecard, written and read back."""
    table = history.behaviour_training_table(_panel(spark, data_dir))
    path = write_version(table, output_root(spark, "behaviour_training_table"))
    return read_version(spark, path, table.schema)


def loss_distribution(spark, data_dir):
    return losses.loss_distribution(_panel(spark, data_dir))


# -- binning -----------------------------------------------------------------------


def quantile_bins(spark, data_dir):
    return binning.quantile_bins(_applicants(spark, data_dir))


def approx_quantile_bins(spark, data_dir):
    return binning.quantile_bins(_applicants(spark, data_dir), approx=True)


def score_breaks(spark, data_dir):
    return binning.score_breaks(_panel(spark, data_dir))


def approx_score_breaks(spark, data_dir):
    return binning.approx_score_breaks(_panel(spark, data_dir))


def score_bins(spark, data_dir):
    mon = _monitor(spark, data_dir)
    return binning.score_bins(mon.panel, mon.breaks)


def risk_grade(spark, data_dir):
    mon = _monitor(spark, data_dir)
    return mon.panel.select("loan_id", "period", "score1", mon.grade().alias("risk_grade"))


# -- stability ---------------------------------------------------------------------


def score_baseline(spark, data_dir):
    return _monitor(spark, data_dir).score_baseline


def variable_baseline(spark, data_dir):
    return _monitor(spark, data_dir, True).variable_baseline


def psi_terms(spark, data_dir):
    return _monitor(spark, data_dir).psi_terms()


def score_psi(spark, data_dir):
    return _monitor(spark, data_dir).score_psi()


def psi_alerts(spark, data_dir):
    return _monitor(spark, data_dir).psi_alerts()


def score_psi_by_product(spark, data_dir):
    mon = _monitor(spark, data_dir)
    return stability.score_psi_by_product(mon.panel, mon.breaks, mon.score_baseline)


def training_drift_report(spark, data_dir):
    return jobs.training_drift_report(_panel(spark, data_dir), load_scorecards(_terms(spark, data_dir)))


def score_distribution(spark, data_dir):
    return _monitor(spark, data_dir).score_distribution()


def bin_share_by_period(spark, data_dir):
    return _monitor(spark, data_dir).bin_share_by_period("score1")


def variables_psi(spark, data_dir):
    return _monitor(spark, data_dir, True).variables_psi()


def variable_psi(spark, data_dir):
    return _monitor(spark, data_dir, True).variable_psi(DEFAULT_VARIABLE)


def variable_distribution(spark, data_dir):
    return _monitor(spark, data_dir, True).variable_distribution(DEFAULT_VARIABLE)


def variable_drift_alerts(spark, data_dir):
    return _monitor(spark, data_dir, True).variable_drift_alerts()


def model_monitoring_summary(spark, data_dir):
    return _monitor(spark, data_dir).model_monitoring_summary()


def monthly_monitoring_run(spark, data_dir, month: _dt.date = _dt.date(2024, 12, 1)):
    return jobs.monthly_monitoring_run(
        spark, _panel(spark, data_dir), month, output_root(spark, "monitoring_history")
    )


# -- scorecards --------------------------------------------------------------------


def score_loans(spark, data_dir):
    card = load_scorecards(_terms(spark, data_dir), ["score1"])["score1"]
    return _score_loans(_panel(spark, data_dir), card)


def score_portfolio(spark, data_dir):
    res = jobs.score_portfolio(
        spark,
        _panel(spark, data_dir),
        _terms(spark, data_dir),
        output_root(spark, "scored_panel"),
        output_root(spark, "scorecard_registry"),
    )
    return res.panel


def fit_scorecard(spark, data_dir):
    """score1's card refitted on all applicants with a known outcome."""
    app = _applicants(spark, data_dir).where(F.col("bad").isin(0, 1))
    bins = binning.fit_quantile_bins(app, config.BINNED_APPLICANT_COLUMNS)
    exprs, order, bounds = quantile_bin_inputs(bins)
    preds = jobs.SCORE1_PREDICTORS
    card = _fit(
        app,
        preds,
        {p: exprs[p] for p in preds if p in exprs},
        {p: order[p] for p in preds if p in order},
        model="score1",
    )
    return terms_frame(spark, card)


def refit_challenger(spark, data_dir):
    return jobs.refit_challenger(_applicants(spark, data_dir), _terms(spark, data_dir))


def select_scorecard_predictors(spark, data_dir):
    """Predictors of the next scorecard, numbers binned by the quartiles of all applicants."""
    app = _applicants(spark, data_dir)
    bins = binning.fit_quantile_bins(app, config.BINNED_APPLICANT_COLUMNS)
    return subset.select_predictors(app, value_exprs={c: b.expr() for c, b in bins.items()})


def recalibrate_scorecards(spark, data_dir):
    return jobs.recalibrate_scorecards(
        spark, _panel(spark, data_dir), _terms(spark, data_dir), output_root(spark, "recalibrated_cards")
    )


def fit_and_score_portfolio(spark, data_dir):
    res = jobs.fit_and_score_portfolio(
        spark,
        _panel(spark, data_dir),
        _applicants(spark, data_dir),
        output_root(spark, "fitted_panel"),
        output_root(spark, "fitted_registry"),
        SEED,
    )
    return res.panel


# -- sampling ----------------------------------------------------------------------


def development_sample(spark, data_dir):
    """1,000 loan-months of score1's development segment."""
    panel = _panel(spark, data_dir)
    dev = binning.development_rows(panel)
    return sampling.development_sample(
        dev, F.expr(jobs.SCORE1_SEGMENT), jobs.SCORE1_SIZE, SEED, ("loan_id", "period", "loaded_at")
    )


def resample_to_rate(spark, data_dir):
    return sampling.resample_to_rate(_applicants(spark, data_dir), 1000, 0.123, 0.1, SEED)


def shuffle_rows(spark, data_dir):
    return sampling.shuffle_rows(_applicants(spark, data_dir), SEED, ["applicant_id"])


def flip_labels(spark, data_dir):
    return sampling.flip_labels(_applicants(spark, data_dir), 0.1, SEED, ["applicant_id"])


def assign_groups(spark, data_dir):
    return sampling.assign_groups(
        _panel(spark, data_dir), PRODUCT_WEIGHTS, SEED, ["loan_id", "period", "loaded_at"]
    )


def scenario_panel(spark, data_dir):
    app = _applicants(spark, data_dir).where(F.col("bad").isin(0, 1))
    return sampling.scenario_panel(app, _scenarios(spark, data_dir), SEED)


def build_demo_panel(spark, data_dir):
    return jobs.build_demo_panel(
        spark, _applicants(spark, data_dir), _scenarios(spark, data_dir), output_root(spark, "demo_panel"), SEED
    )


# -- dashboard ---------------------------------------------------------------------


def resolve_report_requests(spark, data_dir):
    return jobs.resolve_report_requests(
        _requests(spark, data_dir),
        _panel(spark, data_dir),
        _terms(spark, data_dir),
        _stored_columns(spark, data_dir),
    )


def dashboard_refresh(spark, data_dir):
    return jobs.dashboard_refresh(
        spark,
        _panel(spark, data_dir),
        _terms(spark, data_dir),
        _requests(spark, data_dir),
        output_root(spark, "dashboard"),
    )


def dashboard_reports_for_request(spark, data_dir):
    return jobs.read_dashboard(spark, dashboard_refresh(spark, data_dir))
