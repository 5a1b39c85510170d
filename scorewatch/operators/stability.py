"""Population stability of score bands and model variables.

Counts are aggregated first (one row per period and band or value), shares
come from a window over those counts (never over loans), and the development
baseline is joined to the counts. The score baseline has exactly ten rows per
model, so it is broadcast; variable baselines are left to adaptive execution,
which broadcasts them when their measured size is small and shuffles
otherwise.

PSI terms follow these conventions: a band absent from a period adds
nothing, a value unseen in development adds nothing but counts in the
shares, and an empty development band with production rows is +Infinity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import psi_shift, round_half_even
from scorewatch.operators.binning import DEV_QUANTILES_CTE, band, band_sql, development_rows
from scorewatch.operators.scorecard import Scorecard


def score_baseline(
    panel: DataFrame,
    breaks: Mapping[str, Sequence[float | None]],
    start=config.DEV_START,
    end=config.DEV_END,
) -> DataFrame:
    """model, score_bin 1..10, n_dev, p_dev over the development rows.

    Empty bands are included with n_dev 0; rows without a band count in
    neither n_dev nor the denominator of p_dev.
    """
    dev = development_rows(panel, start, end)
    models = list(breaks)
    stacked = dev.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), band(m, breaks[m]).alias("score_bin"))
                    for m in models
                ]
            )
        )
    ).where(F.col("score_bin").isNotNull())
    counts = stacked.groupBy("model", "score_bin").agg(F.count(F.lit(1)).alias("n_dev"))
    n_bins = {m: len(breaks[m]) - 1 for m in models}
    most = max(n_bins.values())
    grid = (
        dev.sparkSession.range(1, most + 1)
        .select(F.col("id").cast("int").alias("score_bin"), F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
        .where(
            F.coalesce(*[F.when(F.col("model") == m, F.lit(n)) for m, n in n_bins.items()]) >= F.col("score_bin")
        )
        .select("model", "score_bin")
    )
    full = grid.join(F.broadcast(counts), ["model", "score_bin"], "left").select(
        "model", "score_bin", F.coalesce("n_dev", F.lit(0)).cast("long").alias("n_dev")
    )
    w = Window.partitionBy("model")
    return full.withColumn("p_dev", F.try_divide(F.col("n_dev").cast("double"), F.sum("n_dev").over(w)))


def psi_term(p: Column, p_dev: Column) -> Column:
    return (
        F.when(p_dev.isNull(), F.lit(None).cast("double"))
        .when(p_dev == 0, F.lit(float("inf")))
        .otherwise((p - p_dev) * F.ln(p / p_dev))
    )


def _shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by)
    return counts.withColumn("p", F.col("n") / F.sum("n").over(w))


def psi_terms(slice_df: DataFrame, baseline: DataFrame, model: str) -> DataFrame:
    """period, score_bin, n, p, p_dev, term per band present in each month."""
    base = baseline.where(F.col("model") == model).select("score_bin", "p_dev")
    counts = slice_df.groupBy("period", "score_bin").agg(F.count(F.lit(1)).alias("n"))
    shares = _shares(counts, ["period"])
    joined = shares.join(F.broadcast(base), "score_bin", "left")
    return joined.select(
        "period", "score_bin", "n", "p", "p_dev", psi_term(F.col("p"), F.col("p_dev")).alias("term")
    )


def _sum_psi(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    return terms.groupBy(*by).agg(
        round_half_even(
            F.lit(100.0) * F.coalesce(F.sum("term"), F.lit(0.0)), 2
        ).alias("psi")
    )


def score_psi(slice_df: DataFrame, baseline: DataFrame, model: str) -> DataFrame:
    """period, psi: monthly PSI of the score bands in percent, 2 digits."""
    return _sum_psi(psi_terms(slice_df, baseline, model), ["period"])


def psi_alerts(psi: DataFrame) -> DataFrame:
    """period, psi, shift ('stable' < 10 <= 'minor' < 25 <= 'major')."""
    return psi.select("period", "psi", psi_shift("psi", config.PSI_MINOR, config.PSI_MAJOR).alias("shift"))


def score_psi_by_product(
    panel: DataFrame, breaks: Mapping[str, Sequence[float | None]], baseline: DataFrame, floor: float = 0.0001
) -> DataFrame:
    """model, product, period, n, psi, psi_floored: drift of each product against the whole development baseline.

    ``psi`` leaves out bands that vanished from a group. ``psi_floored``
    counts all bands, with shares raised to ``floor`` where they are smaller,
    so it is finite and shows vanished bands too.
    """
    by = ["model", "product", "period"]
    bands = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), band(m, b).alias("score_bin")) for m, b in breaks.items()]))
    counts = panel.select("product", "period", bands).groupBy(*by, "score_bin").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.map_from_entries(F.collect_list(F.when(F.col("score_bin").isNotNull(), F.struct("score_bin", "n")))).alias("bands"),
    )
    joined = groups.join(F.broadcast(baseline.select("model", "score_bin", "p_dev")), "model")
    found = F.try_element_at("bands", F.col("score_bin"))
    p, dev = F.coalesce(found, F.lit(0)) / F.col("n"), F.col("p_dev")
    raised = lambda x: F.greatest(x, F.lit(floor))
    return joined.groupBy(*by).agg(
        F.first("n").alias("n"),
        round_half_even(F.lit(100.0) * F.coalesce(F.sum(F.when(found > 0, psi_term(p, dev))), F.lit(0.0)), 2).alias("psi"),
        round_half_even(F.lit(100.0) * F.sum(psi_term(raised(p), raised(dev))), 2).alias("psi_floored"),
    )


def score_distribution(slice_df: DataFrame, baseline: DataFrame, model: str) -> DataFrame:
    """population, score_bin, n, p: pooled production shares next to development."""
    counts = slice_df.groupBy("score_bin").agg(F.count(F.lit(1)).alias("n"))
    prod = _shares(counts, []).select(
        F.lit("production").alias("population"), "score_bin", "n", "p"
    )
    dev = baseline.where(F.col("model") == model).select(
        F.lit("development").alias("population"),
        "score_bin",
        F.col("n_dev").alias("n"),
        F.col("p_dev").alias("p"),
    )
    return prod.unionByName(dev)


def bin_share_by_period(panel: DataFrame, model: str, breaks: Sequence[float | None]) -> DataFrame:
    """period, score_bin, n, p: share of each band within each month."""
    counts = panel.groupBy("period", band(model, breaks).alias("score_bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _shares(counts, ["period"])


# --------------------------------------------------------------------------
# Model variables
# --------------------------------------------------------------------------


def variable_values(
    df: DataFrame, cards: Mapping[str, Scorecard], keep: Sequence[str] = ()
) -> DataFrame:
    """keep..., model, variable, value: one row per row, model and variable.

    A value is the level of the term that it matches. Where none matches it is
    null if a term of the variable has a bound, and else the text as stored.
    """
    items = [
        F.struct(
            F.lit(m).alias("model"), F.lit(v.name).alias("variable"), v.value().alias("value")
        )
        for m, card in cards.items()
        for v in card.variables.values()
    ]
    return df.select(*keep, F.inline(F.array(*items)))


def variable_baseline(
    panel: DataFrame,
    cards: Mapping[str, Scorecard],
    start=config.DEV_START,
    end=config.DEV_END,
) -> DataFrame:
    """model, variable, value, n_dev, p_dev over the development rows.

    A null value is its own group; p_dev divides by all development rows.
    """
    dev = development_rows(panel, start, end)
    counts = variable_values(dev, cards).groupBy("model", "variable", "value").agg(
        F.count(F.lit(1)).alias("n_dev")
    )
    w = Window.partitionBy("model", "variable")
    return counts.withColumn("p_dev", F.col("n_dev") / F.sum("n_dev").over(w))


def _variable_counts(
    slice_df: DataFrame, cards: Mapping[str, Scorecard], by: Sequence[str]
) -> DataFrame:
    vals = variable_values(slice_df, cards, by)
    return vals.groupBy(*by, "model", "variable", "value").agg(F.count(F.lit(1)).alias("n"))


def models_variables_psi(
    slice_df: DataFrame, baseline: DataFrame, cards: Mapping[str, Scorecard]
) -> DataFrame:
    """model, period, variable, psi for every variable of every card, one pass."""
    counts = _variable_counts(slice_df, cards, ["period"])
    shares = _shares(counts, ["model", "period", "variable"])
    base = baseline.select(
        F.col("model").alias("b_model"),
        F.col("variable").alias("b_variable"),
        F.col("value").alias("b_value"),
        "p_dev",
    )
    joined = shares.join(
        base,
        (shares["model"] == base["b_model"])
        & (shares["variable"] == base["b_variable"])
        & shares["value"].eqNullSafe(base["b_value"]),
        "left",
    )
    terms = joined.select(
        "model", "period", "variable", psi_term(F.col("p"), F.col("p_dev")).alias("term")
    )
    return _sum_psi(terms, ["model", "period", "variable"])


def variables_psi(slice_df: DataFrame, baseline: DataFrame, card: Scorecard) -> DataFrame:
    """period, variable, psi of every variable of the card, percent, 2 digits."""
    return models_variables_psi(slice_df, baseline, {card.model: card}).select(
        "period", "variable", "psi"
    )


def variable_psi(
    slice_df: DataFrame, baseline: DataFrame, card: Scorecard, variable: str
) -> DataFrame:
    """period, psi of one variable; fails when it is not a variable of the card."""
    if variable not in card.variables:
        raise ValueError(f"'{variable}' is not a variable of {card.model}")
    one = Scorecard(card.model, card.intercept, {variable: card.variables[variable]})
    return variables_psi(slice_df, baseline, one).select("period", "psi")


def variable_distribution(
    slice_df: DataFrame, baseline: DataFrame, card: Scorecard, variable: str
) -> DataFrame:
    """population, value, n, p of one variable: pooled production and development."""
    if variable not in card.variables:
        raise ValueError(f"'{variable}' is not a variable of {card.model}")
    one = Scorecard(card.model, card.intercept, {variable: card.variables[variable]})
    counts = _variable_counts(slice_df, {card.model: one}, [])
    prod = _shares(counts, []).select(F.lit("production").alias("population"), "value", "n", "p")
    dev = baseline.where(
        (F.col("model") == card.model) & (F.col("variable") == variable)
    ).select(
        F.lit("development").alias("population"),
        "value",
        F.col("n_dev").alias("n"),
        F.col("p_dev").alias("p"),
    )
    return prod.unionByName(dev)


def variable_drift_alerts(
    panel: DataFrame, baseline: DataFrame, cards: Mapping[str, Scorecard]
) -> DataFrame:
    """model, period, variable, psi, shift for variables with PSI of 10 or more."""
    out = models_variables_psi(panel, baseline, cards)
    return out.where(F.col("psi") >= F.lit(config.PSI_MINOR)).withColumn(
        "shift", psi_shift("psi", config.PSI_MINOR, config.PSI_MAJOR)
    )


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests, over the whole portfolio and score1
# --------------------------------------------------------------------------

SCORE_BASELINE_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
dev AS (SELECT l.*, q1, q2 FROM loan_months l JOIN dev_q ON TRUE
        WHERE period >= DATE '2019-01-01' AND period < DATE '2020-01-01'),
c AS (
  SELECT 'score1' AS model, {band_sql('score1', 'q1')} AS score_bin, count(*) AS n FROM dev GROUP BY 2
  UNION ALL
  SELECT 'score2', {band_sql('score2', 'q2')}, count(*) FROM dev GROUP BY 2
),
grid AS (SELECT m.model, r.k::INT AS score_bin FROM (VALUES ('score1'), ('score2')) m(model), range(1, 11) r(k))
SELECT g.model, g.score_bin, coalesce(c.n, 0) AS n_dev,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.model) AS p_dev
FROM grid g LEFT JOIN c ON g.model = c.model AND g.score_bin = c.score_bin
"""

PSI_TERMS_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
base AS (SELECT score_bin, p_dev FROM ({SCORE_BASELINE_SQL}) WHERE model = 'score1'),
c AS (SELECT period, {band_sql('score1', 'q1')} AS score_bin, count(*) AS n
      FROM loan_months JOIN dev_q ON TRUE GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY period) AS p FROM c)
SELECT p.period, p.score_bin, p.n, p.p, b.p_dev,
       CASE WHEN b.p_dev IS NULL THEN NULL WHEN b.p_dev = 0 THEN 'Infinity'::DOUBLE
            ELSE (p.p - b.p_dev) * ln(p.p / b.p_dev) END AS term
FROM p LEFT JOIN base b ON p.score_bin = b.score_bin
"""

SCORE_PSI_SQL = f"""
SELECT period, round_even(100.0 * coalesce(sum(term), 0), 2) AS psi FROM ({PSI_TERMS_SQL}) GROUP BY period
"""

PSI_ALERTS_SQL = f"""
SELECT period, psi, CASE WHEN psi < 10 THEN 'stable' WHEN psi < 25 THEN 'minor' ELSE 'major' END AS shift
FROM ({SCORE_PSI_SQL})
"""

SCORE_PSI_BY_PRODUCT_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
s AS (
  SELECT 'score1' AS model, product, period, {band_sql('score1', 'q1')} AS score_bin FROM loan_months JOIN dev_q ON TRUE
  UNION ALL SELECT 'score2', product, period, {band_sql('score2', 'q2')} FROM loan_months JOIN dev_q ON TRUE
),
g AS (SELECT model, product, period, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT g.*, b.p_dev, (SELECT count(*) FROM s WHERE s.model = g.model AND s.period = g.period
             AND s.product IS NOT DISTINCT FROM g.product AND s.score_bin = b.score_bin) / g.n AS p
      FROM g JOIN ({SCORE_BASELINE_SQL}) b ON g.model = b.model)
SELECT model, product, period, n,
       round_even(100.0 * coalesce(sum(CASE WHEN p = 0 THEN 0 WHEN p_dev = 0 THEN 'Infinity'::DOUBLE ELSE (p - p_dev) * ln(p / p_dev) END), 0), 2) AS psi,
       round_even(100.0 * sum((greatest(p, 1e-4) - greatest(p_dev, 1e-4)) * ln(greatest(p, 1e-4) / greatest(p_dev, 1e-4))), 2) AS psi_floored
FROM p GROUP BY ALL
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
c AS (SELECT {band_sql('score1', 'q1')} AS score_bin, count(*) AS n FROM loan_months JOIN dev_q ON TRUE GROUP BY 1)
SELECT 'production' AS population, score_bin, n, n / sum(n) OVER () AS p FROM c
UNION ALL
SELECT 'development', score_bin, n_dev, p_dev FROM ({SCORE_BASELINE_SQL}) WHERE model = 'score1'
"""

BIN_SHARE_BY_PERIOD_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
c AS (SELECT period, {band_sql('score1', 'q1')} AS score_bin, count(*) AS n
      FROM loan_months JOIN dev_q ON TRUE GROUP BY ALL)
SELECT period, score_bin, n, n / sum(n) OVER (PARTITION BY period) AS p FROM c
"""

# Model variables: the level of the matching term, or the text of variables without bounds.
_VARIABLE_VALUES_CTE = """
t AS (SELECT DISTINCT model, variable, level, low, high FROM scorecard_terms WHERE variable <> '(intercept)'),
vars AS (SELECT model, variable, bool_or(low IS NOT NULL OR high IS NOT NULL) AS binned, min(low) AS minlow
         FROM t GROUP BY model, variable),
numbered AS (SELECT row_number() OVER () AS rid, * FROM loan_months),
long AS (
  SELECT rid, period, 'sex' AS variable, NULL::DOUBLE AS x, sex AS txt FROM numbered
  UNION ALL SELECT rid, period, 'age', age, age::VARCHAR FROM numbered
  UNION ALL SELECT rid, period, 'months_in_residence', months_in_residence, months_in_residence::VARCHAR FROM numbered
  UNION ALL SELECT rid, period, 'months_in_the_job', months_in_the_job, months_in_the_job::VARCHAR FROM numbered
  UNION ALL SELECT rid, period, 'marital_status', NULL, marital_status FROM numbered
  UNION ALL SELECT rid, period, 'flag_res_phone', NULL, flag_res_phone FROM numbered
  UNION ALL SELECT rid, period, 'quant_add_cards', quant_add_cards, quant_add_cards::VARCHAR FROM numbered
  UNION ALL SELECT rid, period, 'profession_code', NULL, profession_code FROM numbered
),
mv AS (
  SELECT v.model, l.rid, l.period, l.variable,
         CASE WHEN v.binned THEN (
                SELECT t.level FROM t
                WHERE t.model = v.model AND t.variable = l.variable
                  AND (l.x <= t.high AND (l.x > t.low OR (t.low = v.minlow AND l.x = t.low))
                       OR t.low IS NULL AND t.high IS NULL AND t.level = l.txt))
              ELSE l.txt END AS value
  FROM long l JOIN vars v ON l.variable = v.variable
)"""

VARIABLE_BASELINE_SQL = f"""
WITH {_VARIABLE_VALUES_CTE.strip()},
dev AS (SELECT * FROM mv WHERE period >= DATE '2019-01-01' AND period < DATE '2020-01-01')
SELECT model, variable, value, count(*) AS n_dev,
       count(*) / sum(count(*)) OVER (PARTITION BY model, variable) AS p_dev
FROM dev GROUP BY model, variable, value
"""

VARIABLES_PSI_SQL = f"""
WITH {_VARIABLE_VALUES_CTE.strip()},
base AS (
  SELECT model, variable, value, count(*) / sum(count(*)) OVER (PARTITION BY model, variable) AS p_dev
  FROM mv WHERE period >= DATE '2019-01-01' AND period < DATE '2020-01-01'
  GROUP BY model, variable, value),
c AS (SELECT model, period, variable, value, count(*) AS n FROM mv WHERE model = 'score1' GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY model, period, variable) AS p FROM c)
SELECT p.period, p.variable,
       round_even(100.0 * coalesce(sum((p.p - b.p_dev) * ln(p.p / b.p_dev)), 0), 2) AS psi
FROM p LEFT JOIN base b
  ON p.model = b.model AND p.variable = b.variable AND p.value IS NOT DISTINCT FROM b.value
GROUP BY p.period, p.variable
"""

VARIABLE_PSI_SQL = f"SELECT period, psi FROM ({VARIABLES_PSI_SQL}) WHERE variable = 'age'"
