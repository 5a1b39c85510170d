"""Discrimination of a score against the default flag: KS, AUC and ROC.

Loans are never ranked. Each group is first reduced to a score histogram, one
row per distinct score with its bad and good counts (at most 1,001 rows per
group for integer scores, whatever the data size), using partial aggregation
before the shuffle. A running sum over the histogram in score order then
gives, with inclusive cumulative counts cb, cg and totals B, G:

    KS  = max |cb*G - cg*B| / (B*G)
    AUC = sum b*(2*cg - g) / (2*B*G)      (ties count half)

Both numerators are whole numbers, computed as decimal(38,0) so that they
stay exact far beyond the range of a long. A group with one class gets null
KS and AUC instead of stopping the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch.functions.expressions import is_binary_target, round_half_even

_EXACT = "decimal(38,0)"


def score_histogram(
    df: DataFrame,
    by: Sequence[str],
    score: str | Column = "score",
    target: str = "bad",
    qualifies: Column | None = None,
) -> DataFrame:
    """Counts of bad and good rows per (by..., score).

    Rows that do not qualify (target not 0/1, null score, or ``qualifies``
    false) land on a null score with zero counts, so every group present in
    ``df`` keeps a row even when none of its rows qualifies.
    """
    s = F.col(score) if isinstance(score, str) else score
    ok = is_binary_target(target) & s.isNotNull()
    if qualifies is not None:
        ok = ok & qualifies
    return (
        df.select(
            *by,
            F.when(ok, s).alias("score"),
            F.when(ok & (F.col(target) == 1), 1).otherwise(0).alias("is_bad"),
            F.when(ok & (F.col(target) == 0), 1).otherwise(0).alias("is_good"),
        )
        .groupBy(*by, "score")
        .agg(
            F.sum("is_bad").cast("long").alias("b"),
            F.sum("is_good").cast("long").alias("g"),
        )
    )


def discrimination(hist: DataFrame, by: Sequence[str]) -> DataFrame:
    """n_bad, n_good, ks and auc (fractions, unrounded) per group of a histogram."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    run = w.orderBy(F.col("score").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = hist.select(
        *by,
        "score",
        "b",
        "g",
        F.sum("b").over(run).alias("cb"),
        F.sum("g").over(run).alias("cg"),
        F.sum("b").over(w).alias("tot_b"),
        F.sum("g").over(w).alias("tot_g"),
    )
    cb, cg = F.col("cb").cast(_EXACT), F.col("cg").cast(_EXACT)
    B, G = F.col("tot_b").cast(_EXACT), F.col("tot_g").cast(_EXACT)
    b, g = F.col("b").cast(_EXACT), F.col("g").cast(_EXACT)
    agg = h.groupBy(*by).agg(
        F.first("tot_b").alias("n_bad"),
        F.first("tot_g").alias("n_good"),
        F.max(F.abs(cb * G - cg * B)).alias("ks_num"),
        F.sum(b * (F.lit(2).cast(_EXACT) * cg - g)).alias("auc_num"),
    )
    den = (F.col("n_bad").cast(_EXACT) * F.col("n_good").cast(_EXACT)).cast("double")
    defined = (F.col("n_bad") > 0) & (F.col("n_good") > 0)
    return agg.select(
        *by,
        F.col("n_bad").cast("long").alias("n_bad"),
        F.col("n_good").cast("long").alias("n_good"),
        F.when(defined, F.col("ks_num").cast("double") / den).alias("ks"),
        F.when(defined, F.col("auc_num").cast("double") / (F.lit(2.0) * den)).alias("auc"),
    )


def stack_models(df: DataFrame, models: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and model: keep..., model, score."""
    return df.select(
        *keep,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), F.col(m).alias("score"))
                    for m in models
                ]
            )
        ),
    )


def model_discrimination(
    panel: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """by..., model, n_bad, n_good, ks, auc for every model, in one histogram."""
    stacked = stack_models(panel, models, [*by, "bad"])
    hist = score_histogram(stacked, [*by, "model"], "score")
    return discrimination(hist, [*by, "model"])


def ks_statistic(panel: DataFrame, models: Sequence[str]) -> DataFrame:
    """model, n_bad, n_good, ks over the whole table."""
    return model_discrimination(panel, models).select("model", "n_bad", "n_good", "ks")


def auc_statistic(panel: DataFrame, models: Sequence[str]) -> DataFrame:
    """model, n_bad, n_good, auc over the whole table."""
    return model_discrimination(panel, models).select("model", "n_bad", "n_good", "auc")


def _percent(c: str) -> Column:
    return round_half_even(F.col(c) * F.lit(100.0), 2)


def ks_by_period(slice_df: DataFrame) -> DataFrame:
    """period, ks: monthly KS of the slice's score in percent, 2 digits."""
    d = discrimination(score_histogram(slice_df, ["period"]), ["period"])
    return d.select("period", _percent("ks").alias("ks"))


def auc_by_period(slice_df: DataFrame) -> DataFrame:
    """period, auc: monthly AUC of the slice's score in percent, 2 digits."""
    d = discrimination(score_histogram(slice_df, ["period"]), ["period"])
    return d.select("period", _percent("auc").alias("auc"))


def discrimination_by_product(panel: DataFrame, models: Sequence[str]) -> DataFrame:
    """product, period, model, n_bad, n_good, ks, auc (percent, 2 digits)."""
    d = model_discrimination(panel, models, ["product", "period"])
    return d.select(
        "product",
        "period",
        "model",
        "n_bad",
        "n_good",
        _percent("ks").alias("ks"),
        _percent("auc").alias("auc"),
    )


def champion_challenger(panel: DataFrame, champion: str = "score1", challenger: str = "score2") -> DataFrame:
    """Monthly KS and AUC of two models on the same rows, and the better one."""
    both = F.col(champion).isNotNull() & F.col(challenger).isNotNull()
    stacked = stack_models(
        panel.withColumn("__both", both), [champion, challenger], ["period", "bad", "__both"]
    )
    hist = score_histogram(stacked, ["period", "model"], "score", qualifies=F.col("__both"))
    d = discrimination(hist, ["period", "model"])
    one = F.col("model") == champion
    wide = d.groupBy("period").agg(
        F.max(F.when(one, F.col("n_bad") + F.col("n_good"))).alias("n"),
        F.max(F.when(one, F.col("ks"))).alias("ks1"),
        F.max(F.when(~one, F.col("ks"))).alias("ks2"),
        F.max(F.when(one, F.col("auc"))).alias("auc1"),
        F.max(F.when(~one, F.col("auc"))).alias("auc2"),
    )
    out = wide.select(
        "period",
        F.col("n").cast("long").alias("n"),
        _percent("ks1").alias("ks1"),
        _percent("ks2").alias("ks2"),
        _percent("auc1").alias("auc1"),
        _percent("auc2").alias("auc2"),
    )
    winner = (
        F.when(F.col("auc1").isNull() | F.col("auc2").isNull(), F.lit(None).cast("string"))
        .when(F.col("auc1") > F.col("auc2"), F.lit(champion))
        .when(F.col("auc2") > F.col("auc1"), F.lit(challenger))
        .otherwise(F.lit("tie"))
    )
    return out.withColumn("winner", winner)


def roc_curve(panel: DataFrame, model: str = "score1") -> DataFrame:
    """period, model, threshold, tpr, fpr: ROC points per month.

    One start row (threshold null, 0, 0) and one row per distinct score t with
    the shares of bad and good rows scoring t or more. Periods lacking a class
    give no rows.
    """
    hist = score_histogram(panel.withColumn("score", F.col(model)), ["period"], "score").where(
        F.col("score").isNotNull()
    )
    w = Window.partitionBy("period")
    down = w.orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = hist.select(
        "period",
        "score",
        F.sum("b").over(down).alias("cb"),
        F.sum("g").over(down).alias("cg"),
        F.sum("b").over(w).alias("tot_b"),
        F.sum("g").over(w).alias("tot_g"),
    ).where((F.col("tot_b") > 0) & (F.col("tot_g") > 0))
    points = h.select(
        "period",
        F.col("score").cast("int").alias("threshold"),
        (F.col("cb") / F.col("tot_b")).alias("tpr"),
        (F.col("cg") / F.col("tot_g")).alias("fpr"),
    )
    starts = h.select("period").distinct().select(
        "period",
        F.lit(None).cast("int").alias("threshold"),
        F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"),
    )
    return starts.unionByName(points).select(
        "period", F.lit(model).alias("model"), "threshold", "tpr", "fpr"
    )


def _mean_bad() -> Column:
    return F.avg(F.when(is_binary_target("bad"), F.col("bad")))


def _drop_latest(series: DataFrame, lag: int) -> DataFrame:
    """Drop the ``lag`` latest rows of a per-period series (a few rows)."""
    w = Window.orderBy(F.col("period").desc())
    return series.withColumn("__rn", F.row_number().over(w)).where(
        F.col("__rn") > lag
    ).drop("__rn")


def mature_periods(slice_df: DataFrame, lag: int = 13) -> DataFrame:
    """period, default_rate without the ``lag`` latest rows of the series."""
    series = slice_df.groupBy("period").agg(_mean_bad().alias("default_rate"))
    return _drop_latest(series, lag)


def backtest(slice_df: DataFrame, lag: int = 13) -> DataFrame:
    """period, series ('pd' or 'default_rate'), value, rounded to 2 digits.

    'pd' is the mean score / 1000 of every period; 'default_rate' the observed
    rate, shown only for periods older than the ``lag`` latest ones.
    """
    series = slice_df.groupBy("period").agg(
        (F.avg("score") / F.lit(1000.0)).alias("pd"), _mean_bad().alias("default_rate")
    )
    pd_rows = series.select(
        "period", F.lit("pd").alias("series"), round_half_even("pd", 2).alias("value")
    )
    dr_rows = _drop_latest(series, lag).select(
        "period",
        F.lit("default_rate").alias("series"),
        round_half_even("default_rate", 2).alias("value"),
    )
    return pd_rows.unionByName(dr_rows)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests. AUC uses the rank-sum (Mann-Whitney)
# form with mid-ranks for ties, an independent route to the same number.
# --------------------------------------------------------------------------


def _discrimination_sql(rows: str, by: str) -> str:
    """KS and AUC per (by) group over a relation with columns by..., score, bad."""
    part = f"PARTITION BY {by}" if by else ""
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}," if by else ""
    keys = [c.strip() for c in by.split(",")] if by else []
    on = " AND ".join(f"auc.{c} IS NOT DISTINCT FROM ks.{c}" for c in keys) or "TRUE"
    return f"""
    WITH q AS (SELECT * FROM ({rows}) WHERE bad IN (0, 1) AND score IS NOT NULL),
    ranked AS (
      SELECT *, rank() OVER ({part} ORDER BY score)
                + (count(*) OVER ({part}{',' if by else ''} score) - 1) / 2.0 AS mid_rank
      FROM q),
    hist AS (SELECT {sel} score, count(*) FILTER (WHERE bad = 1) AS b, count(*) FILTER (WHERE bad = 0) AS g
             FROM q GROUP BY {by}{',' if by else ''} score),
    cum AS (SELECT *, sum(b) OVER ({part} ORDER BY score) AS cb, sum(g) OVER ({part} ORDER BY score) AS cg,
                   sum(b) OVER ({part}) AS tb, sum(g) OVER ({part}) AS tg FROM hist),
    ks AS (SELECT {sel} max(abs(cb * tg - cg * tb))::DOUBLE / (max(tb) * max(tg))::DOUBLE AS ks
           FROM cum WHERE tb > 0 AND tg > 0 {group}),
    auc AS (SELECT {sel} count(*) FILTER (WHERE bad = 1) AS n_bad, count(*) FILTER (WHERE bad = 0) AS n_good,
                   CASE WHEN count(*) FILTER (WHERE bad = 1) > 0 AND count(*) FILTER (WHERE bad = 0) > 0 THEN
                     (sum(mid_rank) FILTER (WHERE bad = 1)
                      - count(*) FILTER (WHERE bad = 1) * (count(*) FILTER (WHERE bad = 1) + 1) / 2.0)
                     / (count(*) FILTER (WHERE bad = 1) * count(*) FILTER (WHERE bad = 0)) END AS auc
            FROM ranked {group})
    SELECT {', '.join('auc.' + c.strip() for c in by.split(',')) + ',' if by else ''}
           auc.n_bad, auc.n_good, ks.ks, auc.auc
    FROM auc LEFT JOIN ks ON {on}
    """


_STACKED_SQL = """
SELECT 'score1' AS model, period, product, score1 AS score, bad FROM loan_months
UNION ALL SELECT 'score2', period, product, score2, bad FROM loan_months
"""

KS_STATISTIC_SQL = f"SELECT model, n_bad, n_good, ks FROM ({_discrimination_sql(_STACKED_SQL, 'model')})"
AUC_STATISTIC_SQL = f"SELECT model, n_bad, n_good, auc FROM ({_discrimination_sql(_STACKED_SQL, 'model')})"

_PERIOD_DISC_SQL = _discrimination_sql("SELECT period, score1 AS score, bad FROM loan_months", "period")

KS_BY_PERIOD_SQL = f"""
SELECT p.period, round_even(100.0 * d.ks, 2) AS ks
FROM (SELECT DISTINCT period FROM loan_months) p LEFT JOIN ({_PERIOD_DISC_SQL}) d USING (period)
"""

AUC_BY_PERIOD_SQL = f"""
SELECT p.period, round_even(100.0 * d.auc, 2) AS auc
FROM (SELECT DISTINCT period FROM loan_months) p LEFT JOIN ({_PERIOD_DISC_SQL}) d USING (period)
"""

DISCRIMINATION_BY_PRODUCT_SQL = f"""
WITH g AS (SELECT DISTINCT product, period, model FROM ({_STACKED_SQL})),
d AS ({_discrimination_sql(_STACKED_SQL, 'product, period, model')})
SELECT g.product, g.period, g.model, coalesce(d.n_bad, 0) AS n_bad, coalesce(d.n_good, 0) AS n_good,
       round_even(100.0 * d.ks, 2) AS ks, round_even(100.0 * d.auc, 2) AS auc
FROM g LEFT JOIN d ON g.product IS NOT DISTINCT FROM d.product AND g.period = d.period AND g.model = d.model
"""

_BOTH_SQL = """
SELECT 'score1' AS model, period, score1 AS score, bad FROM loan_months WHERE score1 IS NOT NULL AND score2 IS NOT NULL
UNION ALL
SELECT 'score2', period, score2, bad FROM loan_months WHERE score1 IS NOT NULL AND score2 IS NOT NULL
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH d AS ({_discrimination_sql(_BOTH_SQL, 'period, model')}),
w AS (
  SELECT p.period,
         coalesce(max(d.n_bad + d.n_good) FILTER (WHERE d.model = 'score1'), 0) AS n,
         round_even(100.0 * max(d.ks) FILTER (WHERE d.model = 'score1'), 2) AS ks1,
         round_even(100.0 * max(d.ks) FILTER (WHERE d.model = 'score2'), 2) AS ks2,
         round_even(100.0 * max(d.auc) FILTER (WHERE d.model = 'score1'), 2) AS auc1,
         round_even(100.0 * max(d.auc) FILTER (WHERE d.model = 'score2'), 2) AS auc2
  FROM (SELECT DISTINCT period FROM loan_months) p LEFT JOIN d USING (period) GROUP BY p.period)
SELECT *, CASE WHEN auc1 IS NULL OR auc2 IS NULL THEN NULL WHEN auc1 > auc2 THEN 'score1'
               WHEN auc2 > auc1 THEN 'score2' ELSE 'tie' END AS winner
FROM w
"""

ROC_CURVE_SQL = """
WITH h AS (
  SELECT period, score1 AS t, count(*) FILTER (WHERE bad = 1) AS b, count(*) FILTER (WHERE bad = 0) AS g
  FROM loan_months WHERE bad IN (0, 1) AND score1 IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(b) OVER (PARTITION BY period ORDER BY t DESC) AS cb,
             sum(g) OVER (PARTITION BY period ORDER BY t DESC) AS cg,
             sum(b) OVER (PARTITION BY period) AS tb, sum(g) OVER (PARTITION BY period) AS tg FROM h)
SELECT period, 'score1' AS model, t::INT AS threshold, cb / tb AS tpr, cg / tg AS fpr FROM c WHERE tb > 0 AND tg > 0
UNION ALL
SELECT DISTINCT period, 'score1', NULL::INT, 0.0, 0.0 FROM c WHERE tb > 0 AND tg > 0
"""

_SERIES_SQL = """
SELECT period, avg(score1) / 1000.0 AS pd, avg(bad) FILTER (WHERE bad IN (0, 1)) AS default_rate,
       row_number() OVER (ORDER BY period DESC) AS rn
FROM loan_months GROUP BY period
"""

BACKTEST_SQL = f"""
SELECT period, 'pd' AS series, round_even(pd, 2) AS value FROM ({_SERIES_SQL})
UNION ALL
SELECT period, 'default_rate', round_even(default_rate, 2) FROM ({_SERIES_SQL}) WHERE rn > 13
"""

MATURE_PERIODS_SQL = f"SELECT period, default_rate FROM ({_SERIES_SQL}) WHERE rn > 13"
