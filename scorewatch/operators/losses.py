"""How high each month's credit losses can get when defaults come together.

One common factor ties the loans of a month: in a bad state of the economy all
of them default more often. The distribution of the month's loss has no closed
form, so it is simulated. The largest exposures are drawn one by one. The many
others are counted by default probability first, and each draw takes a number
of defaults per group, so a simulation costs the same however many loans a
month has.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch.sources.ingest import clean_columns

CORRELATION = 0.15
LEVELS = (0.5, 0.9, 0.99)
DRAWS = 1 << 15  # a probability of 0.99 is then met within 0.0006 (one standard error)
SINGLE = 512  # exposures of a month that are drawn one by one
_FULL = 2000  # sum of both scores that stands for certain default

_NORMAL = NormalDist()
_GRID = np.linspace(-9, 9, 7201)
_BELOW = np.array([_NORMAL.cdf(x) for x in _GRID])


def _thresholds(scores: np.ndarray) -> np.ndarray:
    """The normal quantile of each default probability; 0 and 1 give the infinities."""
    inner = [_NORMAL.inv_cdf(s / _FULL) if 0 < s < _FULL else np.inf if s > 0 else -np.inf for s in scores.tolist()]
    return np.array(inner, float)


def _simulated(loans: pd.DataFrame, correlation: float, seed: int) -> np.ndarray:
    """``DRAWS`` losses of one month, from rows of single loans (n = 1) and of groups."""
    rng = np.random.default_rng(seed)
    # The common factor takes evenly spaced quantiles, so that chance is left to the loans alone.
    common = np.interp((np.arange(DRAWS) + 0.5) / DRAWS, _BELOW, _GRID) * correlation**0.5
    own = (1 - correlation) ** 0.5
    loss = np.zeros(DRAWS)
    for r, limit in zip(loans.itertuples(), _thresholds(loans["scores"].to_numpy()), strict=True):
        bound = (limit - common) / own
        if r.n == 1:
            loss += np.where(rng.standard_normal(DRAWS, np.float32) < bound, r.total, 0.0)
            continue
        k = rng.binomial(r.n, np.interp(bound, _GRID, _BELOW))
        mean = r.total / r.n
        spread = np.sqrt(r.variance * k * (r.n - k) / (r.n - 1)) if r.variance > 0 else 0.0
        loss += np.clip(k * mean + spread * rng.standard_normal(DRAWS), k * r.low, k * r.high)
    return loss


def loss_distribution(
    raw: DataFrame, levels: Sequence[float] = LEVELS, correlation: float = CORRELATION
) -> DataFrame:
    """period, level, expected_mm, loss_mm: mean and quantiles of each month's loss, in millions.

    A loan defaults with the mean probability of its two scores and then loses
    balance x lgd. Defaults of a month share one normal factor with the given
    correlation. Loan-months count once, by the rules of ingestion; those that
    lack a score, a balance or a loss rate are left out. Equal input gives equal
    results.
    """
    loans = clean_columns(raw, "balance", "lgd", "score1", "score2").dropna().select(
        "period", (F.col("score1") + F.col("score2")).alias("scores"), (F.col("balance") * F.col("lgd")).alias("loss")
    ).checkpoint()
    size = F.abs("loss")
    # Spark keeps only the first rows of each month in every task before they meet.
    place = F.row_number().over(Window.partitionBy("period").orderBy(size.desc()))
    limits = loans.withColumn("place", place).where(F.col("place") <= SINGLE + 1).where(F.col("place") == SINGLE + 1)
    cut = loans.join(limits.select("period", size.alias("limit")), "period", "left")
    single = F.col("limit").isNull() | (size > F.col("limit"))
    of_one = cut.where(single).select(
        "period", F.col("scores").cast("double").alias("scores"), F.lit(1).cast("long").alias("n"), F.col("loss").alias("total"),
        F.lit(0.0).alias("variance"), F.col("loss").alias("low"), F.col("loss").alias("high"), (F.col("loss") * F.col("scores") / _FULL).alias("expected"),
    )
    # Narrow groups at low probabilities; certain default is a group of its own.
    alike = F.floor(2 * F.sqrt("scores")) + (F.col("scores") == _FULL).cast("int")
    of_many = cut.where(~single).groupBy("period", alike.alias("alike")).agg(
        F.avg("scores").alias("scores"), F.count(F.lit(1)).alias("n"), F.sum("loss").alias("total"), F.var_pop("loss").alias("variance"),
        F.min("loss").alias("low"), F.max("loss").alias("high"), F.sum(F.col("loss") * F.col("scores") / _FULL).alias("expected"),
    )

    def simulate(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values(["n", "total", "scores"], ascending=[True, False, True])
        drawn = _simulated(month, correlation, month["period"].iloc[0].toordinal())
        found = np.quantile(drawn, levels, method="inverted_cdf") / 1e6
        return pd.DataFrame(
            {"period": month["period"].iloc[0], "level": levels, "expected_mm": month["expected"].sum() / 1e6, "loss_mm": found}
        )

    # The rows are few but the draws are not, so months are dealt out whatever their size in bytes.
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return of_one.unionByName(of_many.drop("alike")).repartition(tasks, "period").groupBy("period").applyInPandas(
        simulate, "period date, level double, expected_mm double, loss_mm double"
    )
