"""Hand-worked cases: ties, bin edges, missing bands, single-class months, rounding."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewatch.functions.expressions import round_half_even
from scorewatch.operators import binning, kpis, performance, stability
from scorewatch.operators.scorecard import fit_scorecard, load_scorecards
from scorewatch.operators.sampling import class_sizes
from scorewatch.operators.selection import filter_products, last_n_periods

JAN = dt.date(2024, 1, 1)


def scores(spark, pairs, period=JAN):
    return spark.createDataFrame([(period, s, b) for s, b in pairs], "period date, score int, bad int")


def disc(spark, pairs):
    d = performance.discrimination(performance.score_histogram(scores(spark, pairs), ["period"]), ["period"])
    return d.first()


def test_tied_scores(spark):
    r = disc(spark, [(100, 0), (200, 0), (200, 1), (300, 0), (400, 1), (400, 1)])
    assert round(100 * r.ks, 2) == 66.67
    assert round(100 * r.auc, 2) == 83.33


def test_constant_score(spark):
    r = disc(spark, [(500, 0), (500, 1), (500, 0)])
    assert r.ks == 0.0 and r.auc == 0.5


def test_inverted_model(spark):
    r = disc(spark, [(100, 1), (200, 0)])
    assert r.ks == 1.0 and r.auc == 0.0


def test_one_class_gives_null(spark):
    r = disc(spark, [(100, 0), (200, 0)])
    assert r.ks is None and r.auc is None and r.n_bad == 0 and r.n_good == 2


def test_auc_of_negated_score_is_complement(spark):
    pairs = [(s, (s * 7 + 3) % 5 == 0) for s in range(0, 1000, 7)]
    pairs = [(s, int(b)) for s, b in pairs]
    a = disc(spark, pairs).auc
    b = disc(spark, [(-s, y) for s, y in pairs]).auc
    assert abs(a + b - 1.0) < 1e-12


def test_ks_auc_invariant_to_increasing_transform(spark):
    pairs = [(s, int((s * 13) % 7 < 3)) for s in range(1, 400, 3)]
    a = disc(spark, pairs)
    b = disc(spark, [(2 * s + 5, y) for s, y in pairs])
    assert a.ks == b.ks and a.auc == b.auc


def psi_of(spark, dev, prod):
    """PSI (percent) of category counts: dev and prod are {category: n}."""
    base_rows = [(k, n, n / sum(dev.values())) for k, n in dev.items()]
    base = spark.createDataFrame(base_rows, "score_bin string, n_dev long, p_dev double").withColumn(
        "model", F.lit("m")
    )
    rows = [(JAN, k) for k, n in prod.items() for _ in range(n)]
    sl = spark.createDataFrame(rows, "period date, score_bin string")
    return stability.score_psi(sl, base, "m").first().psi


def test_psi_plain(spark):
    assert psi_of(spark, {"A": 50, "B": 30, "C": 20}, {"A": 40, "B": 40, "C": 20}) == 5.11


def test_psi_vanished_bin(spark):
    assert psi_of(spark, {"A": 50, "B": 30, "C": 20}, {"A": 50, "B": 50}) == 10.22


def test_psi_unseen_value(spark):
    assert psi_of(spark, {"A": 50, "B": 30, "C": 20}, {"A": 40, "B": 30, "C": 20, "D": 10}) == 2.23


def test_psi_nothing_matches(spark):
    assert psi_of(spark, {"A": 50, "B": 30, "C": 20}, {"D": 10}) == 0.0


def test_psi_empty_development_band(spark):
    assert psi_of(spark, {"A": 50, "B": 50, "C": 0}, {"A": 40, "B": 40, "C": 20}) == math.inf


def test_psi_of_sample_against_itself_is_zero(spark):
    assert psi_of(spark, {"A": 5, "B": 7, "C": 11}, {"A": 5, "B": 7, "C": 11}) == 0.0


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 4, 8, 16)], "x double")
    got = df.agg(F.percentile("x", F.array(*[F.lit(p) for p in (0.1, 0.25, 0.5, 0.9)]))).first()[0]
    assert [round(v, 9) for v in got] == [1.4, 2.0, 4.0, 12.8]


def test_bin_edges(spark):
    df = spark.createDataFrame([(s,) for s in (0, 100, 101, 1000, 1001)] + [(None,)], "s int")
    got = [r[0] for r in df.select(binning.band("s", [0, 100, 200, 1000])).collect()]
    assert got == [None, 1, 2, 3, None, None]


def test_equal_breaks_leave_an_empty_band(spark):
    df = spark.createDataFrame([(s,) for s in (50, 100, 150)], "s int")
    got = [r[0] for r in df.select(binning.band("s", [0, 100, 100, 1000])).collect()]
    assert got == [1, 1, 3]


def test_grades(spark):
    breaks = [float(b) for b in range(0, 1001, 100)]
    df = spark.createDataFrame([(s,) for s in (0, 200, 201, 600, 700, 900, 901, 1001)], "s int")
    got = [r[0] for r in df.select(binning.risk_grade("s", breaks)).collect()]
    assert got == ["A", "A", "B", "B", "C", "D", "E", None]


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.5, 2.5, 0.125, 1.015)], "a double, b double, c double, d double")
    r = df.select(
        round_half_even("a", 0), round_half_even("b", 0), round_half_even("c", 2), round_half_even("d", 2)
    ).first()
    assert tuple(r) == (0.0, 2.0, 0.12, 1.01)


def _months(n, start=dt.date(2020, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@pytest.mark.parametrize("n_periods, n_pd, n_dr", [(15, 15, 2), (12, 12, 0)])
def test_backtest_lag(spark, n_periods, n_pd, n_dr):
    rows = [(p, 100, 1) for p in _months(n_periods)] + [(p, 300, 0) for p in _months(n_periods)]
    sl = spark.createDataFrame(rows, "period date, score int, bad int")
    out = performance.backtest(sl).groupBy("series").count().collect()
    counts = {r["series"]: r["count"] for r in out}
    assert counts.get("pd", 0) == n_pd and counts.get("default_rate", 0) == n_dr


def test_recent_periods_come_from_the_whole_table(spark):
    jan, feb, mar, apr = _months(4)
    rows = [(i, p, "P1") for i, p in enumerate([jan, feb, mar])] + [
        (10 + i, p, "P2") for i, p in enumerate([jan, feb, mar, apr])
    ]
    df = spark.createDataFrame(rows, "loan_id long, period date, product string")
    assert filter_products(last_n_periods(df, 1), ["P1"]).count() == 0
    assert last_n_periods(df, 0).count() == 0
    assert last_n_periods(df, None).count() == 7
    assert filter_products(df, []).count() == 0
    assert filter_products(df, None).count() == 7


def test_resample_sizes():
    assert class_sizes(1000, 0.123, 0.1) == (23, 977)


def test_provision(spark):
    df = spark.createDataFrame(
        [(1, JAN, 7_000_000, 0.3, 200, 300), (2, JAN, None, 0.3, 200, 300)],
        "loan_id long, period date, balance long, lgd double, score1 int, score2 int",
    )
    got = [r.provision for r in kpis.provision(df).orderBy("loan_id").collect()]
    assert got[0] == pytest.approx(525_000.0) and got[1] is None


def test_closed_form_fit(spark):
    rows = [("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 1), ("b", 1), ("b", 1), ("b", 0)]
    df = spark.createDataFrame(rows, "x string, bad int")
    card = fit_scorecard(df, ["x"], model="m")
    assert card.intercept == pytest.approx(-1.098612, abs=1e-6)
    coef = {t.level: t.coefficient for t in card.variables["x"].terms}
    assert coef["a"] == 0.0 and coef["b"] == pytest.approx(2.197225, abs=1e-6)
    got = sorted(r[0] for r in df.select(card.score()).distinct().collect())
    assert got == [250, 750]


def test_latest_kpi_labels(spark):
    rows = [(JAN, 16_234_500_000, 0.3, True, 100, 100, 1)]
    sl = spark.createDataFrame(
        rows, "period date, balance long, lgd double, is_sale boolean, score1 int, score2 int, loan_id long"
    )
    got = {r.kpi: r.label for r in kpis.latest_kpis(sl).collect()}
    assert got["balance_mm"] == "$16,234.50mm"
    assert got["risk_index"] == "3 %"


def test_model_card_scores_match_stored_terms(spark, sf001):
    terms = spark.read.parquet(f"{sf001}/scorecard_terms.parquet")
    cards = load_scorecards(terms)
    assert set(cards) == {"score1", "score2"}
    assert set(cards["score1"].variables) == {
        "age", "marital_status", "months_in_the_job", "flag_res_phone", "quant_add_cards"
    }
    assert cards["score1"].variables["age"].binned
    assert not cards["score1"].variables["marital_status"].binned


def test_score_column_names():
    from scorewatch.operators.selection import score_column_names

    cols = ["score1", "score2", "score1_bin", "Score1", "score", "new_score12", "score３", "scores1"]
    assert score_column_names(cols) == ["score1", "score2", "new_score12"]
