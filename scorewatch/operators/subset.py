"""Choosing the predictors of a scorecard together.

Starting without any, the predictor that lowers the AIC most is added until
none lowers it. Rows are first counted by their combination of levels. All
candidates of a step are then fitted at the same time by Newton's method: one
pass over the counts gives each its log-likelihood, gradient and curvature, of
which only sums per pair of levels reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.expressions import as_text
from scorewatch.operators.scorecard import MAX_LEVELS, FitError

CANDIDATES = (
    "age", "months_in_residence", "months_in_the_job", "sex", "marital_status",
    "flag_res_phone", "quant_add_cards", "profession_code",
)
CERTAIN = 40.0  # log-odds of a level that has only one class; its rows then add nothing to the likelihood
GAIN = 1e-9  # relative change of a log-likelihood or AIC that counts as none
ROUNDS = 200


class _Fit:
    """Newton's method for one set of predictors; ``coefs`` holds the intercept and a value for each level."""

    def __init__(self, columns: list[int], coefs: np.ndarray):
        self.columns, self.coefs = columns, coefs
        self.step, self.likelihood, self.done = np.zeros_like(coefs), -math.inf, False

    def advance(self, likelihood: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        gain = likelihood - self.likelihood
        if gain < -GAIN * (1 + abs(likelihood)):
            self.step /= 2  # too far
            self.coefs = self.coefs - self.step
            return
        self.likelihood = max(likelihood, self.likelihood)
        if gain <= GAIN * (1 + abs(likelihood)) / 10:
            self.done = True
            return
        # Levels of a predictor add up to the intercept, so the least of all equal steps is taken.
        scale = 1 / np.sqrt(np.maximum(np.diag(curvature), 1e-12))
        self.step = scale * (np.linalg.pinv(curvature * np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (gradient * scale))
        self.coefs = self.coefs + self.step


def _sums(codes: np.ndarray, n: np.ndarray, bads: np.ndarray, fit: _Fit, starts: Sequence[int]) -> Iterator[tuple[int, float]]:
    """(place, value) of the log-likelihood, the gradient and the curvature (each pair once) over some patterns."""
    size = len(fit.coefs)
    places = [np.zeros(len(n), np.int64)] + [starts[c] + codes[c] for c in fit.columns]
    eta = sum(fit.coefs[p] for p in places)
    p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
    yield 0, float((bads * eta - n * np.logaddexp(0, eta)).sum())
    for i, a in enumerate(places):
        sums = np.bincount(a, bads - n * p, size)
        yield from ((1 + k, float(sums[k])) for k in np.unique(a).tolist())
        for b in places[i:]:
            pair, at = np.unique(a * size + b, return_inverse=True)
            yield from zip((1 + size + pair).tolist(), np.bincount(at, n * p * (1 - p)).tolist(), strict=True)


def _maximise(patterns: DataFrame, fits: Mapping[str, _Fit], starts: Sequence[int]) -> None:
    """Brings all ``fits`` to the supremum of their likelihood."""
    for _ in range(ROUNDS):
        open_ = {name: f for name, f in fits.items() if not f.done}
        if not open_:
            return

        def work(batches, open_=open_):
            for b in batches:
                codes = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1).T
                n, bads = (b.column(k).to_numpy() for k in (1, 2))
                for name, f in open_.items():
                    place, value = zip(*_sums(codes, n, bads, f, starts), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(place)), pa.array(place), pa.array(value)], names=["fit", "place", "value"])

        sums = patterns.mapInArrow(work, "fit string, place long, value double").groupBy("fit", "place").agg(F.sum("value").alias("value"))
        found = sums.groupBy("fit").agg(F.collect_list("place"), F.collect_list("value"))
        for name, place, value in found.collect():
            size = len(open_[name].coefs)
            flat = np.zeros(1 + size + size * size)
            flat[place] = value
            once = flat[1 + size :].reshape(size, size)  # each pair of levels has one of its two places
            open_[name].advance(flat[0], flat[1 : 1 + size], once + once.T - np.diag(np.diag(once)))
    raise FitError(f"the likelihood of {sorted(open_)} still grows after {ROUNDS} rounds")


def select_predictors(
    rows: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    value_exprs: Mapping[str, Column] | None = None,
    target: str = "bad",
) -> DataFrame:
    """step, variable, aic: the predictors in the order in which they are added, after a step 0 without any.

    All predictors are categories; ``value_exprs`` gives those that are binned.
    Only rows with a target of 0 or 1 and no null candidate count. Levels that
    separate the classes have infinite coefficients, but the likelihood still
    has a supremum, which is what the AIC takes. Of equally good candidates the
    first by name is added.
    """
    spark, candidates = rows.sparkSession, sorted(candidates, key=lambda c: c.encode())
    exprs = dict(value_exprs or {})
    values = rows.where(F.col(target).isin(0, 1)).select(
        F.col(target).alias("__bad"), *[exprs.get(c, as_text(c)).alias(c) for c in candidates]
    ).dropna()
    counts = values.groupBy(*candidates).agg(
        F.count(F.lit(1)).cast("double").alias("__n"), F.sum("__bad").cast("double").alias("__bads")
    ).checkpoint()
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("level"), "__n", "__bads") for c in candidates]))
    found = counts.select(stacked).groupBy("variable", "level").agg(F.sum("__n"), F.sum("__bads"))
    levels: dict[str, dict[str, tuple[float, float]]] = {c: {} for c in candidates}
    for variable, level, n, bads in found.limit(MAX_LEVELS * len(candidates) + 1).collect():
        levels[variable][level] = (n, bads)
    for c, of_c in levels.items():
        if len(of_c) > MAX_LEVELS:
            raise FitError(f"predictor '{c}' has more than {MAX_LEVELS} levels")

    n, bads = (sum(x) for x in zip((0.0, 0.0), *levels[candidates[0]].values()))
    likelihood = sum(k * math.log(k / n) for k in (bads, n - bads) if k)
    steps = [(0, None, 2.0 - 2 * likelihood)]
    if bads in (0, n):
        return spark.createDataFrame(steps, "step int, variable string, aic double")

    # Each level has a place in the coefficients, after the intercept; a fit leaves those of other predictors at 0.
    code, starts, size = {}, [], 1
    for c in candidates:
        starts.append(size)
        code[c] = {lv: k for k, lv in enumerate(sorted(levels[c]))}
        size += len(code[c])
    coded = [F.element_at(F.create_map(*[F.lit(x) for item in code[c].items() for x in item]), F.col(c)) for c in candidates]
    patterns = counts.select(F.array(*coded).cast("array<long>").alias("codes"), "__n", "__bads").checkpoint()

    chosen, coefs = [], np.zeros(size)
    coefs[0] = math.log(bads / (n - bads))
    while len(chosen) < len(candidates):
        fits = {}
        for i, c in enumerate(candidates):
            if c not in chosen:
                start = coefs.copy()
                for lv, (of_level, bad) in levels[c].items():
                    if bad in (0, of_level):
                        start[starts[i] + code[c][lv]] = CERTAIN if bad else -CERTAIN
                fits[c] = _Fit([candidates.index(x) for x in [*chosen, c]], start)
        _maximise(patterns, fits, starts)
        aic = {c: 2 * (1 + sum(len(levels[x]) - 1 for x in [*chosen, c])) - 2 * f.likelihood for c, f in fits.items()}
        slack = GAIN * abs(steps[-1][2])
        best = next(c for c in candidates if c in aic and aic[c] <= min(aic.values()) + slack)
        if aic[best] >= steps[-1][2] - slack:
            break
        chosen.append(best)
        coefs = fits[best].coefs
        steps.append((len(chosen), best, float(aic[best])))
    return spark.createDataFrame(steps, "step int, variable string, aic double")
