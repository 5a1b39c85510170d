"""Jobs: idempotent monitoring upserts, the demo panel, saved registry parts."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators.scorecard import load_scorecards
from scorewatch.plans import jobs
from scorewatch.sources import catalog, registry
from scorewatch.sources.tables import read_current


def test_monitoring_run_upserts_by_month(spark, sf001, scratch):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    hist = f"{scratch}/history"
    dec, nov = dt.date(2024, 12, 1), dt.date(2024, 11, 1)
    first = jobs.monthly_monitoring_run(spark, panel, dec, hist).collect()
    jobs.monthly_monitoring_run(spark, panel, dec, hist)
    jobs.monthly_monitoring_run(spark, panel, nov, hist)
    jobs.monthly_monitoring_run(spark, panel, dt.date(1990, 1, 1), hist)  # no rows: history unchanged
    schema = spark.createDataFrame(first).schema
    rows = read_current(spark, hist, schema).collect()
    assert sorted((r.model, r.period) for r in rows) == sorted(
        [("score1", dec), ("score2", dec), ("score1", nov), ("score2", nov)]
    )
    assert sorted(map(tuple, first)) == sorted(tuple(r) for r in rows if r.period == dec)


def test_demo_panel_structure(spark, sf001):
    app = catalog.load_applicants(spark, f"{sf001}/applicants.parquet")
    sc = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 500.0, 0.2, 0.05), (dt.date(2020, 2, 1), 300.0, 0.1, 0.3)],
        "period date, n double, bad_rate double, noise double",
    )
    out = jobs.demo_panel(app, sc, seed=3)
    assert tuple(out.columns) == jobs.DEMO_COLUMNS
    counts = {(r.period, r.bad_drawn): r["count"] for r in out.groupBy("period", "bad_drawn").count().collect()}
    assert counts == {
        (dt.date(2020, 1, 1), 1): 75, (dt.date(2020, 1, 1), 0): 425,
        (dt.date(2020, 2, 1), 1): 60, (dt.date(2020, 2, 1), 0): 360,
    }
    labels = {r.age for r in out.select("age").distinct().collect()}
    assert all(a is None or a[0] in "[(" and a.endswith("]") for a in labels)


def test_score_portfolio_saves_registry(spark, sf001, scratch):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    res = jobs.score_portfolio(spark, panel, terms, f"{scratch}/scored", f"{scratch}/registry")
    assert res.panel.count() == panel.count()
    assert tuple(res.panel.columns) == jobs.SCORED_COLUMNS
    for part in ("terms", "breaks", "score_baseline", "variable_baseline"):
        assert registry.load_part(spark, f"{scratch}/registry", part).count() > 0
    base = registry.load_part(spark, f"{scratch}/registry", "score_baseline")
    sums = {r.model: r.s for r in base.groupBy("model").agg(F.sum("p_dev").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())


def test_monitoring_run_equals_summary_rows(spark, sf001, scratch):
    from scorewatch.plans.reports import Monitor

    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    month = dt.date(2024, 6, 1)
    run = jobs.monthly_monitoring_run(spark, panel, month, f"{scratch}/history").collect()
    summary = Monitor(panel).model_monitoring_summary().where(F.col("period") == F.lit(month)).collect()
    assert sorted(map(tuple, run)) == sorted(map(tuple, summary))


def test_drift_against_training_rows(spark, sf001):
    """The score's and one variable's PSI, worked out with pandas."""
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    cards = load_scorecards(catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet"))
    found = {(r.model, r.period, r.measure): r.psi for r in jobs.training_drift_report(panel, cards).collect()}
    rows = panel.select("period", "sex", "bad", "score1", *cards["score1"].variables, "months_in_residence").toPandas()
    train = rows[(rows.period >= dt.date(2019, 1, 1)) & (rows.period < dt.date(2020, 1, 1)) & rows.bad.isin([0, 1])]
    train = train[(train.sex == "F") & (train.months_in_residence > 36) & (train.months_in_residence <= 120)]
    train = train.dropna(subset=list(cards["score1"].variables))
    breaks = [0, *np.quantile(train.score1.dropna(), np.arange(1, 10) / 10).round(6), 1000]
    band = lambda s: pd.cut(s, breaks, labels=False)
    measures = {"score": (band(train.score1).dropna(), band(rows.score1)), "marital_status": (train.marital_status, rows.marital_status)}
    for name, (before, now) in measures.items():
        dev = before.value_counts(normalize=True)
        for period, part in now.groupby(rows.period):
            p = part.value_counts(dropna=False, normalize=True)
            p = p[p.index.isin(dev.index)]
            want = 100 * float(((p - dev[p.index]) * np.log(p / dev[p.index])).sum())
            assert found[("score1", period, name)] == pytest.approx(want, abs=0.0051), (name, period)
    n = rows.period.nunique()
    assert len(found) == n * (2 + sum(len(c.variables) for c in cards.values()))


def test_drift_without_training_rows(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet").where("period > '2023-12-01'")
    cards = load_scorecards(catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet"))
    found = jobs.training_drift_report(panel, cards)
    assert found.count() == 12 * 11 and found.where("psi is not null or shift is not null").count() == 0


def test_scored_portfolio_by_hand(spark, scratch):
    """Made-up loans under cards of one variable each: scores, bands, grades and provisions."""
    terms = [(m, "(intercept)", None, None, None, 0.0) for m in ("score1", "score2")]
    terms += [("score1", "sex", "F", None, None, math.log(0.25)), ("score1", "sex", "M", None, None, 0.0)]
    terms += [("score2", "sex", "F", None, None, 0.0), ("score2", "sex", "M", None, None, math.log(4.0))]
    rows = [(i, dt.date(2019, 1, 1), "card", s, 1000, 0.5) for i, s in enumerate("FFFFFFFMMM")]
    rows += [(10, dt.date(2020, 1, 1), None, "F", None, 0.5), (11, dt.date(2020, 1, 1), "auto", "x", 1000, 0.5)]
    columns = "loan_id long, period date, product string, sex string, balance long, lgd double"
    panel = spark.createDataFrame(rows, columns)
    terms = spark.createDataFrame(terms, "model string, variable string, level string, low double, high double, coefficient double")
    found = {r.loan_id: tuple(r)[3:] for r in jobs.score_portfolio(spark, panel, terms, f"{scratch}/s", f"{scratch}/r").panel.collect()}
    # new_score1: seven of 200 and three of 500. The seventh decile lies between them (290), the eighth is 500.
    assert found[0] == (200, 1, 500, 1, "A", 175.0) and found[7] == (500, 8, 800, 8, "D", 325.0)
    assert found[10] == (200, 1, 500, 1, "A", None) and found[11] == (None,) * 6
