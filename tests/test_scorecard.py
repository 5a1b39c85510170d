"""Scorecard fitting against an independent Newton solver, and scoring rules."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewatch import config
from scorewatch.operators import binning
from scorewatch.operators.scorecard import FitError, fit_scorecard, load_scorecards, quantile_bin_inputs
from scorewatch.plans import jobs
from scorewatch.plans.reports import Monitor
from scorewatch.sources import catalog, registry


def newton_logit(X, y, w, iters=50):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (y - p))
        hess = (X * (w * p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_fit_matches_newton(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    app = catalog.load_applicants(spark, f"{data_dir}/applicants.parquet").where(F.col("bad").isin(0, 1))
    bins = binning.fit_quantile_bins(app, config.BINNED_APPLICANT_COLUMNS)
    exprs, order, _ = quantile_bin_inputs(bins)
    preds = jobs.SCORE1_PREDICTORS
    card = fit_scorecard(app, preds, {p: exprs[p] for p in preds if p in exprs}, {p: order[p] for p in preds if p in order})
    # the same fit, by Newton's method on the aggregated patterns in NumPy
    vals = app.select("bad", *[exprs.get(p, F.col(p).cast("string")).alias(p) for p in preds]).dropna()
    pats = vals.groupBy(*preds).agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("b")).toPandas()
    feats = []
    for p in preds:
        levels = [t.level for t in card.variables[p].terms]
        base = levels[0]
        feats += [(p, lv) for lv in levels if lv != base]
    X = np.column_stack([np.ones(len(pats))] + [(pats[p] == lv).astype(float).to_numpy() for p, lv in feats])
    y = (pats["b"] / pats["n"]).to_numpy()
    beta = newton_logit(X, y, pats["n"].to_numpy(dtype=float))
    assert card.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    got = {(p, t.level): t.coefficient for p, v in card.variables.items() for t in v.terms}
    for (p, lv), b in zip(feats, beta[1:]):
        assert got[(p, lv)] == pytest.approx(b, rel=1e-6, abs=1e-9)


def coefficients(card):
    return {(v.name, t.level): t.coefficient for v in card.variables.values() for t in v.terms}


def test_levels_with_one_class_get_infinite_coefficients(spark):
    """Taking out x = a leaves z = v with bad rows only, which leaves x = b without rows of its own class mix."""
    rows = [("a", "u", 0)] * 4 + [("a", "v", 0)] * 3 + [("b", "v", 1)] * 2
    rows += [("b", "u", 1), ("b", "u", 0), ("c", "u", 1), ("c", "u", 0), ("c", "u", 0), ("d", None, 1), ("d", "u", None)]
    card = fit_scorecard(spark.createDataFrame(rows, "x string, z string, bad int"), ["x", "z"])
    got = coefficients(card)
    assert {k: c for k, c in got.items() if np.isinf(c)} == {("x", "a"): -np.inf, ("z", "v"): np.inf}
    # What is left: b has 1 bad of 2 rows, c 1 of 3, all with z = u.
    assert got[("x", "b")] == got[("z", "u")] == 0
    assert card.intercept == pytest.approx(0, abs=1e-8) and got[("x", "c")] == pytest.approx(np.log(1 / 2), rel=1e-6)
    scored = spark.createDataFrame([("a", "u"), ("b", "v"), ("a", "v"), ("b", "u"), ("d", "u")], "x string, z string")
    assert [r[0] for r in scored.select(card.score()).collect()] == [0, 1000, None, 500, None]


def test_one_level_left(spark):
    rows = [("a", 0)] * 5 + [("b", 1), ("b", 0), ("b", 1)]
    card = fit_scorecard(spark.createDataFrame(rows, "x string, bad int"), ["x"])
    assert card.intercept == pytest.approx(np.log(2)) and coefficients(card) == {("x", "b"): 0, ("x", "a"): -np.inf}


def test_fits_without_a_maximum_fail(spark):
    """One class only, levels that separate the classes only together, and free text."""
    make = lambda rows: spark.createDataFrame(rows, "x string, z string, bad int")
    with pytest.raises(FitError, match="both classes"):
        fit_scorecard(make([("a", "u", 0), ("b", "u", 0)]), ["x", "z"])
    with pytest.raises(FitError, match="converge"):
        # bad needs x = b or z = v; each level has both classes
        fit_scorecard(make([("a", "u", 0), ("a", "v", 1), ("b", "u", 1), ("b", "v", 1), ("a", "u", 0), ("c", "v", 0), ("c", "w", 0), ("c", "w", 1)] * 2 + [("b", "x", 0), ("d", "x", 1), ("d", "u", 0)]), ["x", "z"])
    with pytest.raises(FitError, match="levels"):
        fit_scorecard(make([(f"text {i}", "u", i % 2) for i in range(2500)]), ["x", "z"])


def test_aliased_terms_fail(spark):
    rows = [("a", "u", 0), ("a", "u", 1), ("b", "v", 1), ("b", "v", 0), ("b", "v", 1)]
    with pytest.raises(FitError):
        fit_scorecard(spark.createDataFrame(rows, "x string, z string, bad int"), ["x", "z"])


def test_score_null_for_unknown_level_or_null(spark, sf001):
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    card = load_scorecards(terms)["score1"]
    df = spark.createDataFrame(
        [(30, "single", 10, "Y", 1), (30, "Single", 10, "Y", 1), (None, "single", 10, "Y", 1), (130, "single", 10, "Y", 1)],
        "age int, marital_status string, months_in_the_job int, flag_res_phone string, quant_add_cards int",
    )
    got = [r[0] for r in df.select(card.score()).collect()]
    assert got[0] is not None and 0 <= got[0] <= 1000
    assert got[1:] == [None, None, None]


def test_lowest_bin_takes_its_low_bound(spark, sf001):
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    age = load_scorecards(terms)["score1"].variables["age"]
    df = spark.createDataFrame([(18,), (29,), (30,), (17,)], "age int")
    assert [r[0] for r in df.select(age.value()).collect()] == ["[18,29]", "[18,29]", "(29,38]", None]


def test_monitor_from_registry(spark, sf001):
    root = tempfile.mkdtemp(prefix="scorewatch-registry-")
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    mon = Monitor(panel, terms)
    rows = [(m, i, b) for m, bs in mon.breaks.items() for i, b in enumerate(bs)]
    parts = {
        "terms": terms,
        "breaks": spark.createDataFrame(rows, "model string, position int, brk double"),
        "score_baseline": mon.score_baseline,
        "variable_baseline": mon.variable_baseline,
    }
    registry.save(parts, root)
    stored = Monitor.from_registry(spark, panel, root)
    assert stored.breaks == mon.breaks
    assert sorted(stored.score_psi(last_n=12).collect()) == sorted(mon.score_psi(last_n=12).collect())
    assert sorted(stored.variables_psi(model="score2").collect()) == sorted(mon.variables_psi(model="score2").collect())


def test_a_term_without_a_bound_costs_only_its_own_bin(spark):
    terms = [("m", "(intercept)", None, None, None, 0.0), ("m", "x", "[0,5]", 0.0, 5.0, 0.1), ("m", "x", "(5,9]", 5.0, None, 0.2), ("m", "x", "(9,20]", 9.0, 20.0, 0.3)]
    card = load_scorecards(spark.createDataFrame(terms, "model string, variable string, level string, low double, high double, coefficient double"))["m"]
    rows = spark.createDataFrame([(0,), (5,), (7,), (10,), (21,), (None,)], "x int")
    x = card.variables["x"]
    assert [tuple(r) for r in rows.select(x.value(), x.coefficient()).collect()] == [
        ("[0,5]", 0.1), ("[0,5]", 0.1), (None, None), ("(9,20]", 0.3), (None, None), (None, None)
    ]
