"""Start-up, monitoring and dashboard jobs built from the operators.

Each job reads DataFrames, runs its Spark plans and writes versioned tables
(see :mod:`scorewatch.sources.tables`) under folders given by the caller.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch import config
from scorewatch.functions.expressions import is_binary_target, psi_shift, round_half_even
from scorewatch.operators import binning, performance, sampling, stability
from scorewatch.operators.kpis import provision_expr
from scorewatch.operators.recalibration import intercept_shifts, recalibrate
from scorewatch.operators.scorecard import (
    Scorecard,
    card_bin_inputs,
    fit_scorecard,
    load_scorecards,
    quantile_bin_inputs,
    scorecards_frame,
)
from scorewatch.operators.selection import score_column_names
from scorewatch.plans.reports import Monitor
from scorewatch.sources import registry
from scorewatch.sources.schemas import SCORECARD_TERMS
from scorewatch.sources.tables import read_current, read_version, write_version

# --------------------------------------------------------------------------
# Demo panel
# --------------------------------------------------------------------------

DEMO_COLUMNS = (
    "period",
    "draw_id",
    "applicant_id",
    "sex",
    "age",
    "months_in_residence",
    "months_in_the_job",
    "marital_status",
    "flag_res_phone",
    "quant_add_cards",
    "profession_code",
    "bad_drawn",
    "bad",
)


def demo_panel(applicants: DataFrame, scenarios: DataFrame, seed: int) -> DataFrame:
    """Quartile-binned applicants resampled and label-noised per scenario month."""
    app = applicants.where(is_binary_target("bad"))
    binned = binning.quantile_bins(app, config.BINNED_APPLICANT_COLUMNS)
    panel = sampling.scenario_panel(binned, scenarios, seed)
    return panel.select(*DEMO_COLUMNS)


def build_demo_panel(
    spark: SparkSession, applicants: DataFrame, scenarios: DataFrame, out_root: str, seed: int = 42
) -> DataFrame:
    """Write the demo panel partitioned by period; return it as read back."""
    panel = demo_panel(applicants, scenarios, seed)
    path = write_version(panel, out_root, ["period"])
    return read_version(spark, path).select(*DEMO_COLUMNS)


# --------------------------------------------------------------------------
# Scoring the portfolio with stored cards
# --------------------------------------------------------------------------

SCORED_COLUMNS = (
    "loan_id",
    "period",
    "product",
    "new_score1",
    "new_score1_bin",
    "new_score2",
    "new_score2_bin",
    "risk_grade",
    "provision",
)


@dataclass
class ScoredPortfolio:
    panel_path: str
    registry_root: str
    panel: DataFrame
    breaks: dict[str, list[float | None]]


def _breaks_rows(spark: SparkSession, breaks: Mapping[str, Sequence[float | None]]) -> DataFrame:
    rows = [(m, i, b) for m, bs in breaks.items() for i, b in enumerate(bs)]
    return spark.createDataFrame(rows, "model string, position int, brk double")


def rescore(panel: DataFrame, cards: Mapping[str, Scorecard], start=config.DEV_START, end=config.DEV_END):
    """(scored rows, breaks): new scores, bands under breaks of the new 2019
    scores, risk grade and provision, in one projection after one small
    aggregate job for the breaks."""
    m1, m2 = "score1", "score2"
    scored = panel.select(
        "*",
        cards[m1].score().alias("new_score1"),
        cards[m2].score().alias("new_score2"),
    )
    breaks = binning.collect_breaks(
        binning.score_breaks(scored, ["new_score1", "new_score2"], start, end)
    )
    out = scored.select(
        "*",
        binning.band("new_score1", breaks["new_score1"]).alias("new_score1_bin"),
        binning.band("new_score2", breaks["new_score2"]).alias("new_score2_bin"),
        binning.risk_grade("new_score1", breaks["new_score1"]).alias("risk_grade"),
        provision_expr(score_a="new_score1", score_b="new_score2").alias("provision"),
    )
    return out, breaks


def score_portfolio(
    spark: SparkSession,
    panel: DataFrame,
    terms: DataFrame,
    out_root: str,
    registry_root: str,
) -> ScoredPortfolio:
    """Re-score every loan-month with the stored cards and save the results.

    Writes the scored panel partitioned by period, and saves the terms with
    breaks and development baselines as one registry. Breaks and score
    baselines carry the names of the new scores, new_score1 and new_score2:
    they don't fit the scores logged in the panel.
    """
    cards = load_scorecards(terms)
    scored, breaks = rescore(panel, cards)
    path = write_version(scored.select(*SCORED_COLUMNS), out_root, ["period"])
    written = read_version(spark, path)
    parts = {
        "terms": terms.select(*SCORECARD_TERMS.fieldNames()),
        "breaks": _breaks_rows(spark, breaks),
        "score_baseline": stability.score_baseline(written, breaks),
        "variable_baseline": stability.variable_baseline(panel, cards),
    }
    registry.save(parts, registry_root)
    return ScoredPortfolio(path, registry_root, written.select(*SCORED_COLUMNS), breaks)


# --------------------------------------------------------------------------
# Fitting both cards from development samples
# --------------------------------------------------------------------------

# Development segments and predictors of the two production scorecards.
SCORE1_SEGMENT = "sex = 'F' AND months_in_residence > 36 AND months_in_residence <= 120"
SCORE1_PREDICTORS = ("age", "marital_status", "months_in_the_job", "flag_res_phone", "quant_add_cards")
SCORE1_SIZE = 1000
SCORE2_SEGMENT = "months_in_the_job >= 0 AND months_in_the_job <= 12"
SCORE2_PREDICTORS = ("marital_status", "age", "months_in_residence", "profession_code")
SCORE2_SIZE = 2000


@dataclass
class FittedPortfolio:
    cards: dict[str, Scorecard]
    breaks: dict[str, list[float | None]]
    panel_path: str
    registry_root: str
    panel: DataFrame


def fit_and_score_portfolio(
    spark: SparkSession,
    panel: DataFrame,
    applicants: DataFrame,
    out_root: str,
    registry_root: str,
    seed: int = 42,
    sizes: Mapping[str, int] | None = None,
) -> FittedPortfolio:
    """Start-up job: sample, fit both cards, derive breaks and baselines, score.

    Quartile bins of age and tenures come from the applicants with a known
    outcome. Each card is fitted on an exact random sample of its development
    segment (2019 loan-months); when the segment is smaller than the sample
    size the whole segment is used. Breaks are deciles of the rounded scores
    of the training sample, with ends 0 and 1000; score baselines are the
    training sample's band shares and variable baselines the development
    months' value shares. Every loan-month is then scored, banded, graded and
    provisioned in one projection and written partitioned by period, and the
    registry (terms, breaks, baselines) is saved next to it.
    """
    sizes = {"score1": SCORE1_SIZE, "score2": SCORE2_SIZE, **(sizes or {})}
    app = applicants.where(is_binary_target("bad"))
    bins = binning.fit_quantile_bins(app, config.BINNED_APPLICANT_COLUMNS)
    exprs, order, bounds = quantile_bin_inputs(bins)
    dev = binning.development_rows(panel)
    key = ("loan_id", "period", "loaded_at")
    specs = {
        "score1": (SCORE1_SEGMENT, SCORE1_PREDICTORS),
        "score2": (SCORE2_SEGMENT, SCORE2_PREDICTORS),
    }
    cards: dict[str, Scorecard] = {}
    breaks: dict[str, list[float | None]] = {}
    baselines = []
    for model, (segment, predictors) in specs.items():
        seg = F.expr(segment) & F.col("bad").isin(0, 1)
        available = dev.where(seg).count()
        n = min(sizes[model], available)
        sample = sampling.development_sample(dev, seg, n, seed, key)
        sample = sample.persist()
        try:
            card = fit_scorecard(
                sample,
                predictors,
                {p: exprs[p] for p in predictors if p in exprs},
                {p: order[p] for p in predictors if p in order},
                {p: bounds[p] for p in predictors if p in bounds},
                model=model,
                strict=False,
            )
            scored = sample.select("period", card.score().alias(model))
            brk = binning.collect_breaks(
                binning.score_breaks(scored, [model], None, None)
            )[model]
            baselines.append(stability.score_baseline(scored, {model: brk}, None, None))
        finally:
            sample.unpersist()
        cards[model] = card
        breaks[model] = brk
    scored = panel.select(
        "*", *[cards[m].score().alias(f"new_{m}") for m in ("score1", "score2")]
    ).select(
        "loan_id",
        "period",
        "product",
        F.col("new_score1").alias("score1"),
        binning.band("new_score1", breaks["score1"]).alias("score1_bin"),
        F.col("new_score2").alias("score2"),
        binning.band("new_score2", breaks["score2"]).alias("score2_bin"),
        binning.risk_grade("new_score1", breaks["score1"]).alias("risk_grade"),
        "balance",
        "lgd",
        "is_sale",
        "bad",
        provision_expr(score_a="new_score1", score_b="new_score2").alias("provision"),
        *[c for c in config.APPLICANT_VARIABLES],
    )
    path = write_version(scored, out_root, ["period"])
    parts = {
        "terms": scorecards_frame(spark, cards),
        "breaks": _breaks_rows(spark, breaks),
        "score_baseline": baselines[0].unionByName(baselines[1]),
        "variable_baseline": stability.variable_baseline(panel, cards),
    }
    registry.save(parts, registry_root)
    return FittedPortfolio(cards, breaks, path, registry_root, read_version(spark, path))


# --------------------------------------------------------------------------
# Drift against the training rows
# --------------------------------------------------------------------------

SEGMENTS = {"score1": SCORE1_SEGMENT, "score2": SCORE2_SEGMENT}


def training_drift_report(panel: DataFrame, cards: Mapping[str, Scorecard], segments: Mapping[str, str] = SEGMENTS) -> DataFrame:
    """model, period, measure, psi, shift: monthly drift against the rows each model was trained on.

    A model's training rows are those of its development segment with a known
    outcome and all of the model's variables. Its score bands, too, are
    deciles of these rows. ``measure`` is 'score' or a variable's name; psi and
    shift are null for a model without training rows.
    """
    cards = {m: cards[m] for m in segments if m in cards}
    scores, baselines, trained = [], [], []
    for m, card in cards.items():
        known = [F.col(v).isNotNull() for v in card.variables]
        rows = binning.development_rows(panel).where(F.expr(segments[m]) & is_binary_target("bad"))
        rows = rows.where(reduce(and_, known, F.lit(True)))
        breaks = binning.collect_breaks(binning.score_breaks(rows, [m], None, None))
        banded = panel.select("period", binning.band(m, breaks[m]).alias("score_bin"))
        psi = stability.score_psi(banded, stability.score_baseline(rows, breaks, None, None), m)
        scores.append(psi.select(F.lit(m).alias("model"), "period", F.lit("score").alias("measure"), "psi"))
        baselines.append(stability.variable_baseline(rows, {m: card}, None, None))
        trained += [] if rows.isEmpty() else [m]
    variables = stability.models_variables_psi(panel, reduce(DataFrame.unionByName, baselines), cards)
    found = reduce(DataFrame.unionByName, scores, variables.withColumnRenamed("variable", "measure"))
    psi = F.when(F.col("model").isin(trained), F.col("psi"))
    return found.select("model", "period", "measure", psi.alias("psi")).withColumn(
        "shift", psi_shift("psi", config.PSI_MINOR, config.PSI_MAJOR)
    )


# --------------------------------------------------------------------------
# Challenger refit
# --------------------------------------------------------------------------


def refit_challenger(
    applicants: DataFrame,
    terms: DataFrame,
    model: str = "score1",
    split: _dt.date = _dt.date(2023, 1, 1),
) -> DataFrame:
    """Refit a stored card on applicants before ``split`` and compare AUCs after it.

    Output: model ('stored' or 'challenger'), n_bad, n_good, auc in percent.
    Both scores are compared on the same test rows (rows where either is
    null are dropped).
    """
    stored = load_scorecards(terms, [model])[model]
    predictors = list(stored.variables)
    app = applicants.where(is_binary_target("bad"))
    train = app.where(F.col("applied_on") < F.lit(split))
    test = app.where(F.col("applied_on") >= F.lit(split))
    exprs, order, bounds = card_bin_inputs(stored, predictors)
    challenger = fit_scorecard(train, predictors, exprs, order, bounds, model=model)
    scored = test.select(
        "bad", stored.score().alias("stored"), challenger.score().alias("challenger")
    ).where(F.col("stored").isNotNull() & F.col("challenger").isNotNull())
    d = performance.model_discrimination(scored, ["stored", "challenger"])
    return d.select(
        "model", "n_bad", "n_good", round_half_even(F.col("auc") * F.lit(100.0), 2).alias("auc")
    )


def recalibrate_scorecards(spark: SparkSession, panel: DataFrame, terms: DataFrame, registry_root: str) -> DataFrame:
    """Shift each stored card's intercept to the default rate of mature months; save and return the new terms.

    The stored terms stay as they are. Development breaks and baselines belong
    to the old score level, so the new registry holds only terms.
    """
    shifts = intercept_shifts(panel, load_scorecards(terms))
    return registry.scorecard_roundtrip(spark, recalibrate(terms, shifts), registry_root)


# --------------------------------------------------------------------------
# Monitoring history
# --------------------------------------------------------------------------

MONITORING_COLUMNS = ("model", "period", "n", "ks", "auc", "psi", "shift")


def monthly_monitoring_run(
    spark: SparkSession, panel: DataFrame, month: _dt.date, history_root: str
) -> DataFrame:
    """KS, AUC, score PSI and shift of both models for one month, upserted.

    The month's rows replace any earlier rows of that month in the history
    table (a new version is written); a month without rows changes nothing.
    Returns the month's rows.
    """
    mon = Monitor(panel)
    rows = mon.model_monitoring_summary(period=month).select(*MONITORING_COLUMNS)
    fresh = rows.collect()  # at most one row per model
    if not fresh:
        return rows.limit(0)
    new = spark.createDataFrame(fresh, rows.schema)
    history = read_current(spark, history_root, rows.schema)
    kept = history.where(F.col("period") != F.lit(month))
    write_version(kept.unionByName(new), history_root)
    return new


# --------------------------------------------------------------------------
# Report requests and the dashboard
# --------------------------------------------------------------------------


def resolve_report_requests(
    requests: DataFrame,
    panel: DataFrame,
    terms: DataFrame,
    columns: list[str] | None = None,
) -> DataFrame:
    """request_id, valid, reason, n_periods for every stored request.

    Rules, first failure wins: 'unknown model' (not a score column of the
    panel; ``columns`` are the stored column names, by default the panel's),
    'bad last_n', 'unknown variable' (not a variable of the model's card).
    n_periods is how many distinct periods the request selects.
    """
    models = score_column_names(columns if columns is not None else panel.columns)
    n_all = panel.select("period").where(F.col("period").isNotNull()).distinct().count()
    variables = (
        terms.where(F.col("variable") != "(intercept)")
        .select(F.col("model").alias("v_model"), F.col("variable").alias("v_variable"))
        .distinct()
    )
    known = requests.join(
        F.broadcast(variables),
        (requests["model"] == variables["v_model"]) & (requests["variable"] == variables["v_variable"]),
        "left",
    ).select(*requests.columns, F.col("v_variable").isNotNull().alias("__known_var"))
    reason = (
        F.when(~F.col("model").isin(models) | F.col("model").isNull(), F.lit("unknown model"))
        .when(F.col("last_n").isNotNull() & (F.col("last_n") < 1), F.lit("bad last_n"))
        .when(F.col("variable").isNull() | ~F.col("__known_var"), F.lit("unknown variable"))
    )
    out = known.select("request_id", reason.alias("reason"), "last_n")
    valid = F.col("reason").isNull()
    n_periods = F.when(
        valid,
        F.when(F.col("last_n").isNull(), F.lit(n_all)).otherwise(F.least(F.col("last_n"), F.lit(n_all))),
    ).cast("int")
    return out.select("request_id", valid.alias("valid"), "reason", n_periods.alias("n_periods"))


DASHBOARD_REPORTS = (
    "monthly_balance",
    "monthly_sales",
    "monthly_provision",
    "monthly_risk_index",
    "balance_by_product",
    "sales_by_grade",
    "ks_by_period",
    "auc_by_period",
    "backtest",
    "score_psi",
    "score_distribution",
    "variables_psi",
    "variable_distribution",
    "variable_psi",
)


def dashboard_reports(mon: Monitor, products, last_n, model, variable) -> dict[str, DataFrame]:
    """The fourteen report tables of one request."""
    return {
        "monthly_balance": mon.monthly_balance(products, last_n, model),
        "monthly_sales": mon.monthly_sales(products, last_n, model),
        "monthly_provision": mon.monthly_provision(products, last_n, model),
        "monthly_risk_index": mon.monthly_risk_index(products, last_n, model),
        "balance_by_product": mon.balance_by_product(products, last_n, model),
        "sales_by_grade": mon.sales_by_grade(products, last_n, model),
        "ks_by_period": mon.ks_by_period(products, last_n, model),
        "auc_by_period": mon.auc_by_period(products, last_n, model),
        "backtest": mon.backtest(products, last_n, model),
        "score_psi": mon.psi_alerts(products, last_n, model),
        "score_distribution": mon.score_distribution(products, last_n, model),
        "variables_psi": mon.variables_psi(products, last_n, model),
        "variable_distribution": mon.variable_distribution(variable, products, last_n, model),
        "variable_psi": mon.variable_psi(variable, products, last_n, model),
    }


def dashboard_refresh(
    spark: SparkSession,
    panel: DataFrame,
    terms: DataFrame,
    requests: DataFrame,
    out_root: str,
) -> DataFrame:
    """For every valid request, produce all fourteen reports and write each as a table.

    Each report is one table under ``out_root/<report>`` holding the rows of
    every valid request, keyed by request_id, computed for all requests at
    once from pre-aggregated cells (see :mod:`scorewatch.plans.dashboard`).
    Development breaks and baselines are computed once and shared. Returns
    one row per report with the path of its table.
    """
    from scorewatch.plans.dashboard import dashboard_tables

    resolved = resolve_report_requests(requests, panel, terms)
    valid = requests.join(resolved.where("valid"), "request_id", "left_semi")
    mon = Monitor(panel, terms)
    mon.persist_baselines()
    cached: list[DataFrame] = []
    try:
        tables = dashboard_tables(mon, valid, cached=cached)
        paths = [
            (name, write_version(tables[name], f"{out_root.rstrip('/')}/{name}"))
            for name in DASHBOARD_REPORTS
        ]
    finally:
        for df in cached:
            df.unpersist()
        mon.release_baselines()
    return spark.createDataFrame(paths, "report string, path string")


# The column that holds each report's figure.
MEASURES = {
    "monthly_balance": "balance_mm",
    "monthly_sales": "sales_mm",
    "monthly_provision": "provision_mm",
    "monthly_risk_index": "risk_index",
    "balance_by_product": "balance_mm",
    "sales_by_grade": "sales_mm",
    "ks_by_period": "ks",
    "auc_by_period": "auc",
    "backtest": "value",
    "score_psi": "psi",
    "score_distribution": "p",
    "variables_psi": "psi",
    "variable_distribution": "p",
    "variable_psi": "psi",
}


def read_dashboard(spark: SparkSession, tables: DataFrame) -> DataFrame:
    """All reports that :func:`dashboard_refresh` wrote (``tables``) as one long table.

    request_id, report, the reports' dimensions (null where a report lacks
    one), n, and measure, the report's figure. ``level`` is the value of a
    variable in variable_distribution.
    """
    dimensions = {
        "period": "date", "product": "string", "risk_grade": "string", "series": "string", "population": "string",
        "score_bin": "int", "variable": "string", "level": "string", "n": "long",
    }
    parts = []
    for name, path in tables.select("report", "path").collect():
        df = read_version(spark, path)
        df = df.withColumn("measure", F.col(MEASURES[name]).cast("double"))
        if name == "variable_distribution":
            df = df.withColumnRenamed("value", "level")
        held = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in dimensions.items()]
        parts.append(df.select("request_id", F.lit(name).alias("report"), *held, "measure"))
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB) for tests: requests checked against the data and cards.
RESOLVE_REPORT_REQUESTS_SQL = """
WITH n AS (SELECT count(DISTINCT period) AS n_all FROM loan_months),
v AS (SELECT DISTINCT model, variable FROM scorecard_terms WHERE variable <> '(intercept)'),
r AS (
  SELECT q.request_id, q.last_n,
         CASE WHEN q.model IS NULL OR q.model NOT IN ('score1', 'score2') THEN 'unknown model'
              WHEN q.last_n IS NOT NULL AND q.last_n < 1 THEN 'bad last_n'
              WHEN q.variable IS NULL OR NOT EXISTS (SELECT 1 FROM v WHERE v.model = q.model AND v.variable = q.variable)
                THEN 'unknown variable' END AS reason
  FROM report_requests q)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN least(coalesce(last_n, n_all), n_all)::INT END AS n_periods
FROM r JOIN n ON TRUE
"""
