"""Quantile breaks, score bands and risk grades.

Breaks are fitted with one aggregate job (exact ``percentile`` or
``percentile_approx``) and come back to the driver as a handful of numbers per
column, the way an MLlib estimator returns a model. Applying them is a plain
``CASE WHEN`` chain that Spark evaluates inside whole-stage code generation.

Exact ``percentile`` keeps one counter per distinct value in each partial
aggregate, which is small for scores (0 to 1000), ages and month counts. For
continuous columns use the approximate variants.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch import config
from scorewatch.functions.expressions import col_

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUARTILES = [0.25, 0.5, 0.75]


def development_rows(
    panel: DataFrame,
    start: _dt.date = config.DEV_START,
    end: _dt.date = config.DEV_END,
) -> DataFrame:
    """Rows of the development window ``start <= period < end`` (None: open)."""
    if start is not None:
        panel = panel.where(F.col("period") >= F.lit(start))
    if end is not None:
        panel = panel.where(F.col("period") < F.lit(end))
    return panel


# --------------------------------------------------------------------------
# Score breaks
# --------------------------------------------------------------------------


def _breaks_frame(dev: DataFrame, models: Sequence[str], quantile) -> DataFrame:
    aggs = [quantile(F.col(m)).alias(m) for m in models]
    wide = dev.agg(*aggs)
    stacked = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), F.col(m).alias("q"))
                    for m in models
                ]
            )
        )
    )
    inner = F.transform(F.col("q"), lambda x: F.bround(x.cast("double"), 6))
    inner = F.coalesce(inner, F.array_repeat(F.lit(None).cast("double"), len(DECILES)))
    full = F.concat(
        F.array(F.lit(config.SCORE_MIN)), inner, F.array(F.lit(config.SCORE_MAX))
    )
    return stacked.select(
        "model", F.posexplode(full).alias("position", "brk")
    ).select("model", F.col("position").cast("int"), F.col("brk").cast("double"))


def score_breaks(
    panel: DataFrame,
    models: Sequence[str] = config.MODELS,
    start: _dt.date = config.DEV_START,
    end: _dt.date = config.DEV_END,
) -> DataFrame:
    """Decile breaks b0..b10 of each model's development scores.

    b0 = 0 and b10 = 1000; b1..b9 are exact deciles with linear interpolation
    between neighbours, rounded to 6 decimals; they are null for a model
    without development scores. Output: model, position, brk.
    """
    dev = development_rows(panel, start, end)
    arr = F.array(*[F.lit(p) for p in DECILES])
    return _breaks_frame(dev, models, lambda c: F.percentile(c, arr))


def approx_score_breaks(
    panel: DataFrame,
    models: Sequence[str] = config.MODELS,
    start: _dt.date = config.DEV_START,
    end: _dt.date = config.DEV_END,
    accuracy: int = 10_000,
) -> DataFrame:
    """Decile breaks from ``percentile_approx`` (rank error about 1/accuracy)."""
    dev = development_rows(panel, start, end)
    arr = F.array(*[F.lit(p) for p in DECILES])
    return _breaks_frame(
        dev, models, lambda c: F.percentile_approx(c, arr, accuracy)
    )


def collect_breaks(breaks: DataFrame) -> dict[str, list[float | None]]:
    """Bring a (model, position, brk) table to the driver: 11 numbers per model."""
    out: dict[str, list[float | None]] = {}
    rows = breaks.orderBy("model", "position").collect()
    for r in rows:
        out.setdefault(r["model"], []).append(r["brk"])
    return out


def band(c: str | Column, breaks: Sequence[float | None]) -> Column:
    """Score band k in 1..len(breaks)-1 with b(k-1) < x <= b(k).

    Null when x is null or fits no band: a score equal to b0 or above the
    last break has no band. Equal neighbouring breaks leave an empty band.
    """
    x = col_(c)
    if not breaks or any(b is None for b in breaks):
        return F.lit(None).cast("int")
    b = [float(v) for v in breaks]
    e = F.when(x.isNull() | (x <= F.lit(b[0])) | (x > F.lit(b[-1])), F.lit(None))
    for k in range(1, len(b)):
        e = e.when(x <= F.lit(b[k]), F.lit(k))
    return e.cast("int")


GRADES = ("A", "B", "C", "D", "E")
# Decile positions at which the five risk grades end: A takes deciles 1-2,
# B 3-6, C 7, D 8-9 and E 10.
GRADE_UPPER_POSITIONS = (2, 6, 7, 9, 10)


def risk_grade(c: str | Column, breaks: Sequence[float | None]) -> Column:
    """Grade A..E from score1 by merging its development deciles.

    A when b0 <= s <= b2, B to b6, C to b7, D to b9, E to b10; null when s is
    null or outside [b0, b10]. A score of 0 (= b0) is grade A.
    """
    s = col_(c)
    if not breaks or any(b is None for b in breaks):
        return F.lit(None).cast("string")
    b = [float(v) for v in breaks]
    e = F.when(s.isNull() | (s < F.lit(b[0])) | (s > F.lit(b[-1])), F.lit(None))
    for grade, pos in zip(GRADES, GRADE_UPPER_POSITIONS):
        e = e.when(s <= F.lit(b[pos]), F.lit(grade))
    return e.cast("string")


def score_bins(
    panel: DataFrame, breaks: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Each row's band under each model's breaks: loan_id, period, m, m_bin..."""
    cols = [F.col("loan_id"), F.col("period")]
    for m, b in breaks.items():
        cols += [F.col(m), band(m, b).alias(f"{m}_bin")]
    return panel.select(*cols)


# --------------------------------------------------------------------------
# Quantile bins of applicant columns
# --------------------------------------------------------------------------


def format_bound(x: float) -> str:
    """A break as text with at most 3 significant digits, no trailing zeros."""
    return "%.3g" % x


@dataclass(frozen=True)
class QuantileBins:
    """Fitted equal-frequency bins of one column."""

    column: str
    breaks: tuple[float, ...]

    @property
    def labels(self) -> list[str]:
        b = [format_bound(v) for v in self.breaks]
        return [f"[{b[0]},{b[1]}]"] + [
            f"({b[k - 1]},{b[k]}]" for k in range(2, len(b))
        ]

    def expr(self, c: str | Column | None = None) -> Column:
        """Label of the bin holding each value; the first bin is closed."""
        x = col_(c if c is not None else self.column)
        b = self.breaks
        e = F.when(x.isNull() | (x < F.lit(b[0])) | (x > F.lit(b[-1])), F.lit(None))
        for k, label in enumerate(self.labels, start=1):
            e = e.when(x <= F.lit(b[k]), F.lit(label))
        return e.cast("string")


def fit_quantile_bins(
    df: DataFrame,
    cols: Sequence[str] = config.BINNED_APPLICANT_COLUMNS,
    n: int = 4,
    approx: bool = False,
    accuracy: int = 10_000,
) -> dict[str, QuantileBins]:
    """Breaks min, inner quantiles and max of each column, in one aggregate.

    Exact quantiles interpolate linearly at 0-based position (N - 1)p; the
    approximate ones are values of the column whose rank is within about
    N/accuracy of the exact rank. Coinciding breaks raise ValueError.
    """
    probs = [k / n for k in range(1, n)]
    arr = F.array(*[F.lit(p) for p in probs])
    aggs = []
    for c in cols:
        q = (
            F.percentile_approx(F.col(c), arr, accuracy)
            if approx
            else F.percentile(F.col(c), arr)
        )
        aggs += [
            F.min(c).cast("double").alias(f"{c}__lo"),
            q.cast("array<double>").alias(f"{c}__q"),
            F.max(c).cast("double").alias(f"{c}__hi"),
        ]
    row = df.agg(*aggs).first()
    fitted = {}
    for c in cols:
        lo, q, hi = row[f"{c}__lo"], row[f"{c}__q"], row[f"{c}__hi"]
        if lo is None:
            raise ValueError(f"column '{c}' has no values to bin")
        b = tuple([float(lo)] + [float(v) for v in q] + [float(hi)])
        if any(b[k] >= b[k + 1] for k in range(len(b) - 1)):
            raise ValueError(f"column '{c}' has coinciding quantile breaks {b}")
        fitted[c] = QuantileBins(c, b)
    return fitted


def apply_quantile_bins(df: DataFrame, bins: Mapping[str, QuantileBins]) -> DataFrame:
    """Replace each binned column by its label, keeping column order."""
    return df.select(
        *[bins[c].expr().alias(c) if c in bins else F.col(c) for c in df.columns]
    )


def quantile_bins(
    df: DataFrame,
    cols: Sequence[str] = config.BINNED_APPLICANT_COLUMNS,
    n: int = 4,
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Equal-frequency bins with interval labels such as '[18,29]' and '(29,38]'."""
    return apply_quantile_bins(df, fit_quantile_bins(df, cols, n, approx, accuracy))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests: breaks of the 2019 rows, bands and grades
# --------------------------------------------------------------------------

_DECILE_LIST = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"

DEV_QUANTILES_CTE = f"""
dev_q AS (
  SELECT list_transform(quantile_cont(score1, {_DECILE_LIST}), lambda x: round(x, 6)) AS q1,
         list_transform(quantile_cont(score2, {_DECILE_LIST}), lambda x: round(x, 6)) AS q2
  FROM loan_months WHERE period >= DATE '2019-01-01' AND period < DATE '2020-01-01'
)"""


def band_sql(score: str, q: str) -> str:
    """SQL CASE giving the band 1..10 of ``score`` under inner breaks list ``q``."""
    whens = " ".join(f"WHEN {score} <= {q}[{k}] THEN {k}" for k in range(1, 10))
    return f"(CASE WHEN {score} IS NULL OR {score} <= 0 OR {score} > 1000 THEN NULL {whens} ELSE 10 END)"


def grade_sql(score: str, q: str) -> str:
    """SQL CASE giving the risk grade of ``score`` under inner breaks list ``q``."""
    return (
        f"(CASE WHEN {score} IS NULL OR {score} < 0 OR {score} > 1000 THEN NULL "
        f"WHEN {score} <= {q}[2] THEN 'A' WHEN {score} <= {q}[6] THEN 'B' "
        f"WHEN {score} <= {q}[7] THEN 'C' WHEN {score} <= {q}[9] THEN 'D' ELSE 'E' END)"
    )


SCORE_BREAKS_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
lists AS (
  SELECT 'score1' AS model, [0.0] || q1 || [1000.0] AS b FROM dev_q
  UNION ALL SELECT 'score2', [0.0] || q2 || [1000.0] FROM dev_q
)
SELECT model, (i - 1)::INT AS position, b[i]::DOUBLE AS brk
FROM lists, range(1, 12) r(i)
"""

SCORE_BINS_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()}
SELECT loan_id, period, score1, {band_sql('score1', 'q1')} AS score1_bin,
       score2, {band_sql('score2', 'q2')} AS score2_bin
FROM loan_months JOIN dev_q ON TRUE
"""

RISK_GRADE_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()}
SELECT loan_id, period, score1, {grade_sql('score1', 'q1')} AS risk_grade
FROM loan_months JOIN dev_q ON TRUE
"""

GRADE_COUNTS_SQL = f"SELECT risk_grade, count(*) AS n FROM ({RISK_GRADE_SQL}) GROUP BY risk_grade"


def _quartile_label_sql(c: str) -> str:
    """SQL CASE labelling ``c`` by its quartile bin, bounds written as %.3g."""
    q = f"q_{c}"
    b = [f"{q}.lo", f"{q}.q[1]", f"{q}.q[2]", f"{q}.q[3]", f"{q}.hi"]
    f = [f"printf('%.3g', {x})" for x in b]
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN {c} <= {b[1]} THEN '[' || {f[0]} || ',' || {f[1]} || ']' "
        f"WHEN {c} <= {b[2]} THEN '(' || {f[1]} || ',' || {f[2]} || ']' "
        f"WHEN {c} <= {b[3]} THEN '(' || {f[2]} || ',' || {f[3]} || ']' "
        f"ELSE '(' || {f[3]} || ',' || {f[4]} || ']' END"
    )


QUANTILE_BINS_SQL = (
    "WITH "
    + ", ".join(
        f"q_{c} AS (SELECT min({c})::DOUBLE AS lo, quantile_cont({c}, [0.25, 0.5, 0.75]) AS q, "
        f"max({c})::DOUBLE AS hi FROM applicants)"
        for c in config.BINNED_APPLICANT_COLUMNS
    )
    + """
SELECT applicant_id, applied_on, sex, """
    + f"{_quartile_label_sql('age')} AS age, "
    + f"{_quartile_label_sql('months_in_residence')} AS months_in_residence, "
    + f"{_quartile_label_sql('months_in_the_job')} AS months_in_the_job, "
    + """marital_status, flag_res_phone, quant_add_cards, profession_code, bad, notes
FROM applicants, """
    + ", ".join(f"q_{c}" for c in config.BINNED_APPLICANT_COLUMNS)
)
