"""Logistic scorecards: fit, store, apply.

A scorecard is a short list of terms (model, variable, level, low, high,
coefficient). Applying it is a column expression: binned numeric predictors
become ``CASE WHEN low < x <= high`` chains, categorical ones a literal map
lookup, and the score is ``rint(1000 / (1 + exp(-eta)))``. Nothing leaves the
JVM, so scoring a panel is one projection with no shuffle.

Fitting aggregates the development rows to one row per distinct combination
of predictor levels (bounded by the product of the level counts, not by the
data size) and runs MLlib's IRLS solver for a binomial GLM on those weighted
rows, which gives the unpenalised maximum-likelihood fit of the row data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.functions.expressions import as_text, col_
from scorewatch.operators.binning import QuantileBins
from scorewatch.sources.schemas import SCORECARD_TERMS

INTERCEPT = "(intercept)"


class FitError(RuntimeError):
    """The likelihood has no unique finite maximum (aliasing or separation)."""


@dataclass(frozen=True)
class Term:
    level: str | None
    low: float | None
    high: float | None
    coefficient: float


@dataclass
class Variable:
    name: str
    terms: list[Term] = field(default_factory=list)

    @property
    def binned(self) -> bool:
        """Whether any term has a bound, so that values outside all bins have no value of their own."""
        return any(t.low is not None or t.high is not None for t in self.terms)

    def _match(self, x: Column, of) -> Column:
        """``of`` the term that the value ``x`` matches; null when none does.

        Each term matches on its own: a term with both bounds when
        low < x <= high (x = low too for the variable's smallest low), a term
        with neither when its level equals the value as text. A term that
        lacks one of its bounds matches nothing, which costs only its own bin.
        """
        ranged = sorted((t for t in self.terms if t.low is not None and t.high is not None), key=lambda t: (t.low, t.high))
        exact = [t for t in self.terms if t.low is None and t.high is None and t.level is not None]
        parts = []
        if ranged:
            number = x.try_cast("double")
            lowest = min(t.low for t in self.terms if t.low is not None)
            chain = F
            for t in ranged:
                above = number >= F.lit(t.low) if t.low == lowest else number > F.lit(t.low)
                chain = chain.when(above & (number <= F.lit(t.high)), F.lit(of(t)))
            parts.append(chain)
        if exact:
            levels = F.create_map(*[F.lit(v) for t in exact for v in (t.level, of(t))])
            parts.append(F.try_element_at(levels, as_text(x)))
        return F.coalesce(*parts) if parts else F.lit(None)

    def value(self, c: str | Column | None = None) -> Column:
        """The row's value of this variable: the level of the term it matches, or its text if no term has a bound."""
        x = col_(self.name if c is None else c)
        return self._match(x, lambda t: t.level).cast("string") if self.binned else as_text(x)

    def coefficient(self, c: str | Column | None = None) -> Column:
        """Coefficient of the term the row's value matches; null when none does."""
        x = col_(self.name if c is None else c)
        return self._match(x, lambda t: float(t.coefficient)).cast("double")


@dataclass
class Scorecard:
    model: str
    intercept: float
    variables: dict[str, Variable]
    converged: bool = True  # False for a fit kept although its coefficients still grew

    def eta(self, columns: Mapping[str, str | Column] | None = None) -> Column:
        e = F.lit(float(self.intercept))
        for name, v in self.variables.items():
            c = columns.get(name) if columns else None
            e = e + v.coefficient(c)
        return e

    def score(self, columns: Mapping[str, str | Column] | None = None) -> Column:
        """Integer score 0..1000: 1000 x default probability, half to even.

        A row has no score if one of its levels stands for certain default and
        another for certain repayment.
        """
        p = F.lit(1000.0) / (F.lit(1.0) + F.exp(-self.eta(columns)))
        certain = {t.coefficient for v in self.variables.values() for t in v.terms if math.isinf(t.coefficient)}
        if len(certain) == 2:
            p = F.when(~F.isnan(p), p)
        return F.rint(p).cast("int")

    def terms_rows(self) -> list[tuple]:
        rows = [(self.model, INTERCEPT, None, None, None, float(self.intercept))]
        for v in self.variables.values():
            for t in v.terms:
                rows.append((self.model, v.name, t.level, t.low, t.high, float(t.coefficient)))
        return rows


def load_scorecards(terms: DataFrame, models: Sequence[str] | None = None) -> dict[str, Scorecard]:
    """Collect the named models of a registry (default: all) into scorecards; repeated terms count once."""
    if models is not None:
        terms = terms.where(F.col("model").isin(list(models)))
    rows = (
        terms.select("model", "variable", "level", "low", "high", "coefficient")
        .dropDuplicates(["model", "variable", "level"])
        .collect()
    )
    cards: dict[str, Scorecard] = {}
    for r in sorted(rows, key=lambda r: (r["model"], r["variable"], r["level"] or "")):
        card = cards.setdefault(r["model"], Scorecard(r["model"], 0.0, {}))
        if r["variable"] == INTERCEPT:
            card.intercept = float(r["coefficient"])
            continue
        var = card.variables.setdefault(r["variable"], Variable(r["variable"]))
        var.terms.append(Term(r["level"], r["low"], r["high"], float(r["coefficient"])))
    return cards


def scorecards_frame(spark: SparkSession, cards: Mapping[str, Scorecard]) -> DataFrame:
    rows = [row for c in cards.values() for row in c.terms_rows()]
    return spark.createDataFrame(rows, SCORECARD_TERMS)


def score_loans(panel: DataFrame, card: Scorecard) -> DataFrame:
    """loan_id, period, model, score: the card applied to every row."""
    return panel.select(
        "loan_id", "period", F.lit(card.model).alias("model"), card.score().alias("score")
    )


# --------------------------------------------------------------------------
# Fitting
# --------------------------------------------------------------------------


MAX_LEVELS = 1000  # of a predictor; more are free text, not categories


def _byte_order(values):
    return sorted(values, key=lambda s: s.encode("utf-8"))


def _level_counts(patterns: DataFrame, predictors: Sequence[str], model: str) -> dict[str, dict[str, tuple[float, float]]]:
    """Rows and bad rows of every level of every predictor."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(p).alias("variable"), F.col(p).alias("level"), "__n", "__bads") for p in predictors])
    )
    counts = patterns.select(stacked).groupBy("variable", "level").agg(F.sum("__n"), F.sum("__bads"))
    out: dict[str, dict[str, tuple[float, float]]] = {p: {} for p in predictors}
    for variable, level, n, bads in counts.limit(MAX_LEVELS * len(predictors) + 1).collect():
        out[variable][level] = (n, bads)
    for p, levels in out.items():
        if len(levels) > MAX_LEVELS:
            raise FitError(f"{model}: predictor '{p}' has more than {MAX_LEVELS} levels")
    return out


def _peel(patterns: DataFrame, predictors: Sequence[str], model: str):
    """(patterns, level counts, coefficients) after taking out levels that have only one class.

    Such a level has an infinite coefficient. The rows of all of them leave
    together, which can leave other levels with one class, so this repeats.
    """
    certain: dict[str, dict[str, float]] = {p: {} for p in predictors}
    while True:
        counts = _level_counts(patterns, predictors, model)
        if not counts[predictors[0]]:
            raise FitError(f"{model}: no development rows whose levels have both classes")
        pure = {
            p: {lv: math.inf if bads else -math.inf for lv, (n, bads) in levels.items() if bads in (0, n)}
            for p, levels in counts.items()
        }
        if not any(pure.values()):
            return patterns, counts, certain
        for p, levels in pure.items():
            certain[p] |= levels
            if levels:
                patterns = patterns.where(~F.col(p).isin(list(levels)))


def fit_scorecard(
    rows: DataFrame,
    predictors: Sequence[str],
    value_exprs: Mapping[str, Column] | None = None,
    level_order: Mapping[str, Sequence[str]] | None = None,
    bounds: Mapping[str, Mapping[str, tuple[float, float]]] | None = None,
    target: str = "bad",
    model: str = "model",
    max_iter: int = 100,
    tol: float = 1e-10,
    strict: bool = True,
) -> Scorecard:
    """Unpenalised logistic regression of ``target`` on categorical predictors.

    ``value_exprs`` maps a predictor to the expression giving its category
    (for example a quantile bin label); other predictors are taken as text.
    Rows whose target is not 0/1 or with a null predictor are dropped.

    A level whose rows are all good gets the coefficient -Infinity, one whose
    rows are all bad Infinity. Their rows leave the fit together, and this
    repeats until every level has both classes. A level that loses all its
    rows that way gets no term. The base level of a predictor is the first
    remaining one of ``level_order`` (for binned predictors, the lowest bin),
    otherwise the smallest remaining value in byte order; base levels get
    coefficient 0.

    Raises FitError when a coefficient is not identifiable or levels separate
    the classes only together. With ``strict=False`` such a separated fit is
    kept as the solver leaves it and marked as not converged.
    """
    value_exprs, level_order, bounds = dict(value_exprs or {}), dict(level_order or {}), dict(bounds or {})
    vals = rows.where(F.col(target).isin(0, 1)).select(
        F.col(target).alias("__y"),
        *[value_exprs.get(p, as_text(p)).alias(p) for p in predictors],
    ).dropna(subset=list(predictors))
    patterns = vals.groupBy(*predictors).agg(
        F.count(F.lit(1)).cast("double").alias("__n"),
        F.sum("__y").cast("double").alias("__bads"),
    )
    patterns = patterns.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mixed, counts, certain = _peel(patterns, predictors, model)
        levels: dict[str, list[str]] = {}
        for p in predictors:
            order = [lv for lv in level_order.get(p, ()) if lv in counts[p]]
            levels[p] = order + _byte_order(set(counts[p]) - set(order))
        features = [(p, lv) for p in predictors for lv in levels[p][1:]]
        if features:
            intercept, coefs, converged = _fit_patterns(mixed, features, model, max_iter, tol, strict)
        else:
            n, bads = (sum(x) for x in zip(*counts[predictors[0]].values()))
            intercept, coefs, converged = math.log(bads / (n - bads)), [], True
    finally:
        patterns.unpersist()

    fitted = {p: {levels[p][0]: 0.0} for p in predictors}
    for (p, lv), c in zip(features, coefs):
        fitted[p][lv] = float(c)
    variables = {
        p: Variable(p, [Term(lv, *bounds.get(p, {}).get(lv, (None, None)), c) for lv, c in (fitted[p] | certain[p]).items()])
        for p in predictors
    }
    return Scorecard(model, intercept, variables, converged)


def _fit_patterns(patterns, features, model, max_iter, tol, strict) -> tuple[float, list[float], bool]:
    """Intercept and coefficients of the 0/1 ``features`` (predictor, level), by MLlib's solver on weighted patterns."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    names = [f"__f_{i}" for i in range(len(features))]
    data = patterns.select(
        (F.col("__bads") / F.col("__n")).alias("label"),
        F.col("__n").alias("weight"),
        *[F.when(F.col(p) == lv, 1.0).otherwise(0.0).alias(name) for name, (p, lv) in zip(names, features)],
    )
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, maxIter=max_iter, tol=tol, weightCol="weight"
    )
    fitted = glm.fit(VectorAssembler(inputCols=names, outputCol="features").transform(data))
    converged = fitted.summary.numIterations < max_iter
    if strict and not converged:
        raise FitError(
            f"{model}: the fit did not converge in {max_iter} iterations; levels separate the classes together"
        )
    try:
        fitted.summary.coefficientStandardErrors
    except Exception as exc:
        if converged:
            raise FitError(f"{model}: a coefficient is not identifiable (aliased terms)") from exc
    return float(fitted.intercept), list(fitted.coefficients.toArray()), converged


def quantile_bin_inputs(
    bins: Mapping[str, QuantileBins],
) -> tuple[dict[str, Column], dict[str, list[str]], dict[str, dict[str, tuple[float, float]]]]:
    """Value expressions, level order and bounds for predictors binned by quantiles."""
    exprs, order, bounds = {}, {}, {}
    for c, qb in bins.items():
        exprs[c] = qb.expr()
        order[c] = qb.labels
        bounds[c] = {
            lab: (qb.breaks[k], qb.breaks[k + 1]) for k, lab in enumerate(qb.labels)
        }
    return exprs, order, bounds


def card_bin_inputs(
    card: Scorecard, predictors: Sequence[str]
) -> tuple[dict[str, Column], dict[str, list[str]], dict[str, dict[str, tuple[float, float]]]]:
    """Value expressions, level order and bounds taken from a stored card's bins."""
    exprs, order, bounds = {}, {}, {}
    for p in predictors:
        v = card.variables.get(p)
        if v is None or not v.binned:
            continue
        exprs[p] = v.value()
        ordered = sorted((t for t in v.terms if t.low is not None and t.high is not None), key=lambda t: (t.low, t.high))
        order[p] = [t.level for t in ordered]
        bounds[p] = {t.level: (t.low, t.high) for t in ordered}
    return exprs, order, bounds


def terms_frame(spark: SparkSession, card: Scorecard) -> DataFrame:
    """variable, level, coefficient of a fitted card (intercept first)."""
    schema = T.StructType(
        [
            T.StructField("variable", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
        ]
    )
    rows = [(r[1], r[2], r[5]) for r in card.terms_rows()]
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests: score1's stored card applied to every row
# --------------------------------------------------------------------------

SCORE_LOANS_SQL = """
WITH t AS (SELECT DISTINCT model, variable, level, low, high, coefficient FROM scorecard_terms WHERE model = 'score1'),
lo AS (SELECT variable, min(low) AS minlow FROM t WHERE low IS NOT NULL GROUP BY variable),
bins AS (SELECT t.*, lo.minlow FROM t JOIN lo USING (variable)),
numbered AS (SELECT row_number() OVER () AS rid, * FROM loan_months),
terms AS (
  SELECT n.rid,
    (SELECT coefficient FROM t WHERE variable = '(intercept)') AS c0,
    (SELECT b.coefficient FROM bins b WHERE b.variable = 'age' AND n.age <= b.high
       AND (n.age > b.low OR (b.low = b.minlow AND n.age = b.low))) AS c_age,
    (SELECT b.coefficient FROM bins b WHERE b.variable = 'months_in_the_job' AND n.months_in_the_job <= b.high
       AND (n.months_in_the_job > b.low OR (b.low = b.minlow AND n.months_in_the_job = b.low))) AS c_job,
    (SELECT coefficient FROM t WHERE variable = 'marital_status' AND level = n.marital_status) AS c_ms,
    (SELECT coefficient FROM t WHERE variable = 'flag_res_phone' AND level = n.flag_res_phone) AS c_ph,
    (SELECT coefficient FROM t WHERE variable = 'quant_add_cards' AND level = n.quant_add_cards::VARCHAR) AS c_qc
  FROM numbered n
)
SELECT n.loan_id, n.period, 'score1' AS model,
       round_even(1000.0 / (1.0 + exp(-(c0 + c_age + c_job + c_ms + c_ph + c_qc))), 0)::INT AS score
FROM numbered n JOIN terms USING (rid)
"""
