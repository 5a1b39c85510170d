"""KS and AUC against a brute-force pairwise count on generated samples; ROC endpoints."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewatch.operators import performance

JAN = dt.date(2024, 1, 1)

pairs = st.lists(st.tuples(st.integers(0, 20), st.integers(0, 1)), min_size=2, max_size=40)


def brute(pairs):
    bads = [s for s, y in pairs if y == 1]
    goods = [s for s, y in pairs if y == 0]
    if not bads or not goods:
        return None, None
    wins = sum((b > g) + 0.5 * (b == g) for b in bads for g in goods)
    auc = wins / (len(bads) * len(goods))
    ks = max(
        abs(sum(b <= t for b in bads) / len(bads) - sum(g <= t for g in goods) / len(goods))
        for t in sorted({s for s, _ in pairs})
    )
    return ks, auc


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs)
def test_matches_brute_force(spark, sample):
    df = spark.createDataFrame([(JAN, s, y) for s, y in sample], "period date, score int, bad int")
    r = performance.discrimination(performance.score_histogram(df, ["period"]), ["period"]).first()
    ks, auc = brute(sample)
    if ks is None:
        assert r.ks is None and r.auc is None
    else:
        assert abs(r.ks - ks) < 1e-12 and abs(r.auc - auc) < 1e-12


def test_roc_endpoints(spark, sf001):
    from scorewatch.sources import catalog

    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    roc = performance.roc_curve(panel, "score1")
    starts = roc.where(F.col("threshold").isNull())
    assert starts.where((F.col("tpr") != 0) | (F.col("fpr") != 0)).count() == 0
    lowest = roc.where(F.col("threshold").isNotNull()).groupBy("period").agg(
        F.min_by("tpr", "threshold").alias("tpr"), F.min_by("fpr", "threshold").alias("fpr")
    )
    assert lowest.where((F.col("tpr") != 1.0) | (F.col("fpr") != 1.0)).count() == 0
    assert starts.count() == lowest.count()
