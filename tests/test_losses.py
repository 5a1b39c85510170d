"""Loss distributions against exact probabilities of small made-up months and a plain simulation."""

import datetime as dt

import numpy as np
import pytest

from scorewatch.operators import losses
from scorewatch.sources import schemas

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def panel(spark, loans):
    """Loan snapshots of (period, balance, lgd, score1, score2)."""
    names = schemas.LOAN_MONTHS.fieldNames()
    rows = []
    for i, (period, balance, lgd, score1, score2) in enumerate(loans):
        r = {"loan_id": i, "period": period, "balance": balance, "lgd": lgd, "score1": score1, "score2": score2}
        r |= {"loaded_at": dt.datetime(2024, 4, 1), "source_file": "a.csv"}
        rows.append(tuple(r.get(c) for c in names))
    return spark.createDataFrame(rows, schemas.LOAN_MONTHS)


def found(frame):
    out = {}
    for r in frame.orderBy("period", "level").collect():
        out.setdefault(r.period, []).append((r.level, r.expected_mm, r.loss_mm))
    return out


def test_small_months(spark):
    loans = [
        (JAN, 4_000_000, 0.5, 200, 200),  # defaults with probability 0.2
        (FEB, 1_000_000, 0.5, 1000, 1000),  # always
        (FEB, 9_000_000, 0.5, 0, 0),  # never
        (FEB, 9_000_000, None, 500, 500),
        (MAR, 1_000_000, 0.5, None, 10),
    ]
    months = found(losses.loss_distribution(panel(spark, loans)))
    assert months == {
        JAN: [(0.5, pytest.approx(0.4), 0.0), (0.9, pytest.approx(0.4), 2.0), (0.99, pytest.approx(0.4), 2.0)],
        FEB: [(q, 0.5, 0.5) for q in losses.LEVELS],
    }
    assert losses.loss_distribution(panel(spark, loans[-1:])).isEmpty()


@pytest.mark.parametrize("rare", [False, True])
def test_grouped_loans_lose_as_much_as_single_ones(spark, rare):
    rng = np.random.default_rng(5)
    n = 3000
    balance = rng.lognormal(11, 1.5, n).astype(int) - 2000  # some are negative
    scores = rng.integers(0, 4 if rare else 400, (n, 2))
    rows = [(JAN, int(b), 0.4, int(s), int(t)) for b, (s, t) in zip(balance, scores, strict=True)]
    month = found(losses.loss_distribution(panel(spark, rows)))[JAN]
    p, loss = scores.sum(1) / 2000, balance * 0.4 / 1e6
    assert [m for _, m, _ in month] == pytest.approx([(p * loss).sum()] * 3)

    limit = losses._thresholds(scores.sum(1))
    drawn = []
    for _ in range(20):
        common = rng.standard_normal((2000, 1)) * losses.CORRELATION**0.5
        own = rng.standard_normal((2000, n), np.float32) * (1 - losses.CORRELATION) ** 0.5
        drawn.append((common + own < limit) @ loss)
    drawn = np.concatenate(drawn)
    for level, _, quantile in month:
        slack = 0.3 * (1 - level)
        assert (drawn < quantile - 1e-9).mean() <= level + slack and (drawn <= quantile + 1e-9).mean() >= level - slack
