"""Screening of columns, stress tests and recalibration against plain Python on small made-up tables."""

import math

import numpy as np
import pytest

from scorewatch.operators import screening
from scorewatch.sources import catalog


def by_hand(rows, column):
    """n_missing, iv, ks and auc from all pairs of rows."""
    known = [(r[column], r["bad"]) for r in rows if r["bad"] in (0, 1)]
    values = [(v, b) for v, b in known if v is not None]
    B, G = sum(b for _, b in known), sum(1 - b for _, b in known)
    group = lambda v: v
    if column in screening.BINNED_COLUMNS:
        x = np.array([v for v, _ in values], float)
        breaks = sorted({round(float(v), 6) for v in (x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max())})
        group = lambda v: None if v is None else sum(v > b for b in breaks[1:-1])
    cells = {}
    for v, b in known:
        cells.setdefault(group(v), [0, 0])[1 - b] += 1
    iv = 0.0
    for b, g in cells.values():
        b, g = max(b, 0.5) / B, max(g, 0.5) / G
        iv += (b - g) * math.log(b / g)
    missing = len(known) - len(values)
    if column in screening.TEXT_COLUMNS:
        return missing, iv, None, None
    bads, goods = (np.sort([float(v) for v, b in values if b == k]) for k in (1, 0))
    every = np.unique(np.concatenate([bads, goods]))
    below = lambda s, side: np.searchsorted(s, every, side)
    ks = np.max(np.abs(below(bads, "right") / len(bads) - below(goods, "right") / len(goods)))
    auc = np.mean((np.searchsorted(goods, bads, "left") + np.searchsorted(goods, bads, "right")) / 2) / len(goods)
    return missing, iv, ks, auc


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_screening_equals_plain_python(spark, sf001, odd, data):
    panel = catalog.load_portfolio(spark, f"{sf001 if data == 'sf0.01' else odd}/loan_months.parquet")
    rows = [r.asDict() for r in panel.select("bad", *screening.TEXT_COLUMNS, *screening.NUMBER_COLUMNS).collect()]
    found = {r.variable: tuple(r)[1:] for r in screening.screen_predictors(panel).collect()}
    assert set(found) == {*screening.TEXT_COLUMNS, *screening.NUMBER_COLUMNS}
    for column, got in found.items():
        want = by_hand(rows, column)
        for a, b in zip(got, want, strict=True):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9), column


def test_screening_of_one_class(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet").where("bad = 0")
    assert {tuple(r)[2:] for r in screening.screen_predictors(panel).collect()} == {(None, None, None)}
    empty = screening.screen_predictors(panel.limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, None, None, None)} and len(empty) == 10


STRESS = "period string, balance long, lgd double, score1 int, score2 int"
