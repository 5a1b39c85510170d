"""Approximate breaks stay within their rank tolerance; exact ones interpolate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewatch import config
from scorewatch.operators import binning
from scorewatch.sources import catalog


def _rank_gap(values: np.ndarray, b: float, target: float) -> float:
    """Distance from ``target`` (a 0-based position) to the positions holding ``b``."""
    lo = np.searchsorted(values, b, side="left")
    hi = np.searchsorted(values, b, side="right") - 1
    if lo > hi:  # b is not a data value: it lies between positions hi and lo
        lo, hi = hi, lo
    return 0.0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))


def test_approx_score_breaks_rank_tolerance(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    got = binning.collect_breaks(binning.approx_score_breaks(panel))
    dev = binning.development_rows(panel)
    for m in config.MODELS:
        x = np.sort(np.array([r[0] for r in dev.select(m).where(F.col(m).isNotNull()).collect()], dtype=float))
        b = got[m]
        assert b[0] == 0.0 and b[10] == 1000.0 and all(b[i] <= b[i + 1] for i in range(10))
        for k in range(1, 10):
            assert _rank_gap(x, b[k], (len(x) - 1) * k / 10) <= 0.005 * len(x)


def test_approx_quantile_bins_rank_tolerance(spark, sf001):
    app = catalog.load_applicants(spark, f"{sf001}/applicants.parquet")
    fitted = binning.fit_quantile_bins(app, approx=True)
    exact = binning.fit_quantile_bins(app)
    for c, qb in fitted.items():
        x = np.sort(np.array([r[0] for r in app.select(c).where(F.col(c).isNotNull()).collect()], dtype=float))
        assert qb.breaks[0] == x[0] and qb.breaks[-1] == x[-1]
        for k, p in enumerate([0.25, 0.5, 0.75], start=1):
            assert _rank_gap(x, qb.breaks[k], (len(x) - 1) * p) <= 0.01 * len(x)
        assert exact[c].breaks[0] == qb.breaks[0]


def test_exact_breaks_match_numpy(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    got = binning.collect_breaks(binning.score_breaks(panel))
    dev = binning.development_rows(panel)
    for m in config.MODELS:
        x = np.array([r[0] for r in dev.select(m).where(F.col(m).isNotNull()).collect()], dtype=float)
        want = [round(v, 6) for v in np.quantile(x, [k / 10 for k in range(1, 10)])]
        assert got[m][1:10] == pytest.approx(want, abs=1e-9)


def test_coinciding_breaks_fail(spark):
    df = spark.createDataFrame([(0,)] * 10 + [(5,), (9,)], "x int")
    with pytest.raises(ValueError):
        binning.fit_quantile_bins(df, ["x"])


def test_quantile_labels(spark):
    df = spark.createDataFrame([(v,) for v in (18, 22, 29, 33, 38, 45, 50, 70, 120)], "age int")
    qb = binning.fit_quantile_bins(df, ["age"])["age"]
    assert qb.labels == ["[18,29]", "(29,38]", "(38,50]", "(50,120]"]
    got = [r[0] for r in df.select(qb.expr()).collect()]
    assert got == ["[18,29]", "[18,29]", "[18,29]", "(29,38]", "(29,38]", "(38,50]", "(38,50]", "(50,120]", "(50,120]"]
