"""Choice of predictors against plain logistic fits of all rows."""

import math

import numpy as np
import pytest

from scorewatch.operators import subset
from scorewatch.operators.binning import quantile_bins
from scorewatch.plans import queries as q
from scorewatch.sources import catalog


def likelihood(columns, bad):
    """Log-likelihood of a plain Newton fit on one row per observation, run until separated levels add nothing."""
    x = np.column_stack([np.ones(len(bad))] + [np.array(c) == v for c in columns for v in sorted(set(c))[1:]]).astype(float)
    beta, best = np.zeros(x.shape[1]), -math.inf
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        now = -np.logaddexp(0, np.where(bad == 1, -1, 1) * (x @ beta)).sum()
        if now - best < 1e-11 * abs(now):
            break
        best = now
        beta += np.linalg.lstsq(x.T @ (x * (p * (1 - p) + 1e-14)[:, None]), x.T @ (bad - p), rcond=1e-14)[0]
    return max(best, now)


def by_hand(rows, names):
    bad = np.array([r["bad"] for r in rows])
    value = {c: [str(r[c]) for r in rows] for c in names}
    steps = [(0, None, 2 - 2 * likelihood([], bad))]
    chosen = []
    while len(chosen) < len(names):
        aic = {}
        for c in sorted(set(names) - set(chosen)):
            some = [value[x] for x in [*chosen, c]]
            aic[c] = 2 * (1 + sum(len(set(v)) - 1 for v in some)) - 2 * likelihood(some, bad)
        best = min(aic, key=aic.get)
        if aic[best] >= steps[-1][2]:
            break
        chosen.append(best)
        steps.append((len(chosen), best, aic[best]))
    return steps


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_steps_equal_plain_fits(spark, sf001, odd, data):
    folder = sf001 if data == "sf0.01" else odd
    found = sorted(tuple(r) for r in q.select_scorecard_predictors(spark, folder).collect())
    rows = quantile_bins(catalog.load_applicants(spark, f"{folder}/applicants.parquet"))
    rows = rows.where("bad in (0, 1)").select("bad", *subset.CANDIDATES).dropna().collect()
    want = by_hand([r.asDict() for r in rows], subset.CANDIDATES)
    assert [s[:2] for s in found] == [s[:2] for s in want] and len(found) > 2
    assert [s[2] for s in found] == pytest.approx([s[2] for s in want], rel=1e-7)


def test_separated_equal_and_missing_values(spark):
    # Made-up rows: a and b are equal and have a level of one class only, c says nothing.
    rows = [(k % 2 if k < 40 else 0, *["x" if k < 40 else "y"] * 2, "u" if k % 4 < 2 else "v") for k in range(80)]
    rows += [(1, None, "x", "u"), (None, "x", "x", "u"), (7, "x", "x", "u")]
    table = spark.createDataFrame(rows, "bad int, a string, b string, c string")
    found = subset.select_predictors(table, ["c", "b", "a"]).orderBy("step").collect()
    alone = -2 * (20 * math.log(0.25) + 60 * math.log(0.75))
    assert [tuple(r) for r in found] == [(0, None, pytest.approx(2 + alone)), (1, "a", pytest.approx(4 + 80 * math.log(2)))]
    for part in (table.where("bad = 0"), table.limit(0)):
        assert [tuple(r) for r in subset.select_predictors(part, ["a"]).collect()] == [(0, None, 2.0)]
