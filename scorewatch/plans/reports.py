"""The monitoring reports, each a DataFrame behind one dashboard tile or chart.

:class:`Monitor` ties a loan panel to its scorecards. It fits the score breaks
once (one aggregate job returning 11 numbers per model) and builds every
report lazily from the report slice, so a caller can run one report or write
all of them; development baselines are small aggregates that each report
plan recomputes from the pruned development months unless the caller passes
stored ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import is_binary_target, psi_shift, round_half_even
from scorewatch.operators import kpis, performance, stability
from scorewatch.operators.binning import DEV_QUANTILES_CTE, band_sql
from scorewatch.operators.scorecard import Scorecard, load_scorecards
from scorewatch.operators.selection import Portfolio


class Monitor:
    """A loan panel, its development breaks and (optionally) its scorecards."""

    def __init__(
        self,
        panel: DataFrame,
        terms: DataFrame | None = None,
        models: Sequence[str] = config.MODELS,
        dev_start=config.DEV_START,
        dev_end=config.DEV_END,
        breaks: dict[str, list[float | None]] | None = None,
        cards: Mapping[str, Scorecard] | None = None,
        score_baseline: DataFrame | None = None,
        variable_baseline: DataFrame | None = None,
    ):
        self.portfolio = Portfolio(panel, models, dev_start, dev_end, breaks)
        self.panel = panel
        self.models = tuple(models)
        self._terms = terms
        self._cards = dict(cards) if cards is not None else None
        self._score_baseline = score_baseline
        self._variable_baseline = variable_baseline

    @classmethod
    def from_registry(cls, spark, panel: DataFrame, registry_root: str, **kwargs) -> "Monitor":
        """A monitor using the terms, breaks and baselines saved in a registry.

        Parts that were never saved are computed from the panel as usual, and
        so are breaks and score baselines saved for scores other than the
        monitor's ``models``.
        """
        from scorewatch.operators.binning import collect_breaks
        from scorewatch.sources import registry

        part = lambda name: registry.load_part(spark, registry_root, name)
        breaks = collect_breaks(part("breaks"))
        fitting = set(kwargs.get("models", config.MODELS)) <= set(breaks)
        return cls(
            panel,
            part("terms"),
            breaks=breaks if fitting else None,
            score_baseline=part("score_baseline") if fitting and not part("score_baseline").isEmpty() else None,
            variable_baseline=None if part("variable_baseline").isEmpty() else part("variable_baseline"),
            **kwargs,
        )

    # -- shared inputs ----------------------------------------------------

    @property
    def breaks(self) -> dict[str, list[float | None]]:
        return self.portfolio.breaks

    @property
    def cards(self) -> dict[str, Scorecard]:
        if self._cards is None:
            if self._terms is None:
                raise ValueError("this report needs the scorecard registry (terms)")
            self._cards = {
                m: c for m, c in load_scorecards(self._terms, self.models).items()
            }
        return self._cards

    def card(self, model: str) -> Scorecard:
        if model not in self.cards:
            raise ValueError(f"no stored scorecard for model '{model}'")
        return self.cards[model]

    @property
    def score_baseline(self) -> DataFrame:
        if self._score_baseline is None:
            self._score_baseline = stability.score_baseline(
                self.panel, self.breaks, self.portfolio.dev_start, self.portfolio.dev_end
            )
        return self._score_baseline

    @property
    def variable_baseline(self) -> DataFrame:
        if self._variable_baseline is None:
            self._variable_baseline = stability.variable_baseline(
                self.panel, self.cards, self.portfolio.dev_start, self.portfolio.dev_end
            )
        return self._variable_baseline

    def persist_baselines(self) -> None:
        """Keep the development baselines for reuse by many reports.

        They are small aggregates; a lost executor only makes Spark
        recompute them from the development months.
        """
        self._score_baseline = self.score_baseline.persist()
        if self._terms is not None or self._cards is not None:
            self._variable_baseline = self.variable_baseline.persist()

    def release_baselines(self) -> None:
        for df in (self._score_baseline, self._variable_baseline):
            if df is not None:
                df.unpersist()

    def slice(self, products=None, last_n=None, model="score1", extra: Sequence[str] = ()) -> DataFrame:
        return self.portfolio.slice(products, last_n, model, extra)

    def _rows(self, products, last_n, model, extra: Sequence[str] = ()) -> DataFrame:
        """The slice of reports that use no score band."""
        return self.portfolio.slice(products, last_n, model, extra, banded=False)

    def grade(self, c="score1"):
        return self.portfolio.grade(c)

    # -- portfolio tiles and charts ---------------------------------------

    def monthly_balance(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.monthly_balance(self._rows(products, last_n, model))

    def monthly_sales(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.monthly_sales(self._rows(products, last_n, model, ["score2"]))

    def monthly_provision(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.monthly_provision(self._rows(products, last_n, model, ["score2"]))

    def monthly_risk_index(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.monthly_risk_index(self._rows(products, last_n, model, ["score2"]))

    def latest_kpis(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.latest_kpis(self._rows(products, last_n, model, ["score2"]))

    def balance_by_product(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.balance_by_product(self._rows(products, last_n, model))

    def sales_by_grade(self, products=None, last_n=None, model="score1") -> DataFrame:
        return kpis.sales_by_grade(self._rows(products, last_n, model), self.grade("score1"))

    # -- model performance --------------------------------------------------

    def ks_by_period(self, products=None, last_n=None, model="score1") -> DataFrame:
        return performance.ks_by_period(self._rows(products, last_n, model))

    def auc_by_period(self, products=None, last_n=None, model="score1") -> DataFrame:
        return performance.auc_by_period(self._rows(products, last_n, model))

    def backtest(self, products=None, last_n=None, model="score1", lag=config.OUTCOME_LAG) -> DataFrame:
        return performance.backtest(self._rows(products, last_n, model), lag)

    def mature_periods(self, products=None, last_n=None, model="score1", lag=config.OUTCOME_LAG) -> DataFrame:
        return performance.mature_periods(self._rows(products, last_n, model), lag)

    # -- stability ----------------------------------------------------------

    def psi_terms(self, products=None, last_n=None, model="score1") -> DataFrame:
        return stability.psi_terms(self.slice(products, last_n, model), self.score_baseline, model)

    def score_psi(self, products=None, last_n=None, model="score1") -> DataFrame:
        return stability.score_psi(self.slice(products, last_n, model), self.score_baseline, model)

    def psi_alerts(self, products=None, last_n=None, model="score1") -> DataFrame:
        return stability.psi_alerts(self.score_psi(products, last_n, model))

    def score_distribution(self, products=None, last_n=None, model="score1") -> DataFrame:
        return stability.score_distribution(
            self.slice(products, last_n, model), self.score_baseline, model
        )

    def variables_psi(self, products=None, last_n=None, model="score1") -> DataFrame:
        card = self.card(model)
        sl = self._rows(products, last_n, model, list(card.variables))
        return stability.variables_psi(sl, self.variable_baseline, card)

    def variable_psi(self, variable: str, products=None, last_n=None, model="score1") -> DataFrame:
        card = self.card(model)
        if variable not in card.variables:
            raise ValueError(f"'{variable}' is not a variable of {model}")
        sl = self._rows(products, last_n, model, [variable])
        return stability.variable_psi(sl, self.variable_baseline, card, variable)

    def variable_distribution(self, variable: str, products=None, last_n=None, model="score1") -> DataFrame:
        card = self.card(model)
        if variable not in card.variables:
            raise ValueError(f"'{variable}' is not a variable of {model}")
        sl = self._rows(products, last_n, model, [variable])
        return stability.variable_distribution(sl, self.variable_baseline, card, variable)

    # -- whole-portfolio monitoring -----------------------------------------

    def model_monitoring_summary(self, period=None) -> DataFrame:
        """model, period, n, ks, auc, psi, shift for every model and month.

        One histogram (model, period, score) feeds KS and AUC, and one count
        table (model, period, band) feeds PSI; both come from one scan.
        """
        panel = self.panel
        if period is not None:
            panel = panel.where(F.col("period") == F.lit(period))
        stacked = panel.select(
            "period",
            "bad",
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(m).alias("model"),
                            F.col(m).alias("score"),
                            self.portfolio.band(m).alias("score_bin"),
                        )
                        for m in self.models
                    ]
                )
            ),
        )
        # One grouping of the stacked rows feeds the histogram (KS, AUC) and the
        # band counts (PSI); each branch reads only the few columns it needs
        # and is reduced map-side before its small shuffle.
        ok = is_binary_target("bad") & F.col("score").isNotNull()
        cells = stacked.groupBy("model", "period", "score", "score_bin").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(ok & (F.col("bad") == 1), 1)).alias("b"),
            F.count(F.when(ok & (F.col("bad") == 0), 1)).alias("g"),
        )
        hist = (
            cells.withColumn("score", F.when((F.col("b") + F.col("g")) > 0, F.col("score")))
            .groupBy("model", "period", "score")
            .agg(F.sum("b").cast("long").alias("b"), F.sum("g").cast("long").alias("g"))
        )
        disc = performance.discrimination(hist, ["model", "period"])
        counts = cells.groupBy("model", "period", "score_bin").agg(F.sum("n").alias("n"))
        w_total = F.sum("n").over(Window.partitionBy("model", "period"))
        shares = counts.withColumn("p", F.col("n") / w_total)
        base = F.broadcast(self.score_baseline.select("model", "score_bin", "p_dev"))
        terms = shares.join(base, ["model", "score_bin"], "left").select(
            "model", "period", "n", stability.psi_term(F.col("p"), F.col("p_dev")).alias("term")
        )
        psi = terms.groupBy("model", "period").agg(
            F.sum("n").alias("n"),
            round_half_even(F.lit(100.0) * F.coalesce(F.sum("term"), F.lit(0.0)), 2).alias("psi"),
        )
        out = psi.join(disc, ["model", "period"], "left").select(
            "model",
            "period",
            F.col("n").cast("long").alias("n"),
            round_half_even(F.col("ks") * F.lit(100.0), 2).alias("ks"),
            round_half_even(F.col("auc") * F.lit(100.0), 2).alias("auc"),
            "psi",
            psi_shift("psi", config.PSI_MINOR, config.PSI_MAJOR).alias("shift"),
        )
        return out

    def variable_drift_alerts(self) -> DataFrame:
        return stability.variable_drift_alerts(self.panel, self.variable_baseline, self.cards)

    def discrimination_by_product(self) -> DataFrame:
        return performance.discrimination_by_product(self.panel, self.models)

    def champion_challenger(self) -> DataFrame:
        return performance.champion_challenger(self.panel, self.models[0], self.models[1])

    def calibration_by_grade(self) -> DataFrame:
        return kpis.calibration_by_grade(self.panel, self.grade("score1"))

    def grade_counts(self) -> DataFrame:
        return kpis.grade_counts(self.panel, self.grade("score1"))

    def bin_share_by_period(self, model="score1") -> DataFrame:
        return stability.bin_share_by_period(self.panel, model, self.breaks[model])


# Equivalent SQL (DuckDB) for tests: the monitoring summary of both models.
MODEL_MONITORING_SUMMARY_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
stacked AS (
  SELECT 'score1' AS model, period, score1 AS score, bad, {band_sql('score1', 'q1')} AS score_bin
  FROM loan_months JOIN dev_q ON TRUE
  UNION ALL
  SELECT 'score2', period, score2, bad, {band_sql('score2', 'q2')} FROM loan_months JOIN dev_q ON TRUE
),
dev AS (SELECT model, score_bin, count(*) AS n FROM stacked
        WHERE period >= DATE '2019-01-01' AND period < DATE '2020-01-01' AND score_bin IS NOT NULL GROUP BY ALL),
base AS (SELECT model, score_bin, n / sum(n) OVER (PARTITION BY model) AS p_dev FROM dev),
c AS (SELECT model, period, score_bin, count(*) AS n FROM stacked GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY model, period) AS p FROM c),
psi AS (
  SELECT p.model, p.period, sum(p.n) AS n,
         round_even(100.0 * coalesce(sum(CASE WHEN b.p_dev IS NULL THEN NULL WHEN b.p_dev = 0 THEN 'Infinity'::DOUBLE
                                           ELSE (p.p - b.p_dev) * ln(p.p / b.p_dev) END), 0), 2) AS psi
  FROM p LEFT JOIN base b ON p.model = b.model AND p.score_bin = b.score_bin
  GROUP BY p.model, p.period),
h AS (SELECT model, period, score, count(*) FILTER (WHERE bad = 1) AS b, count(*) FILTER (WHERE bad = 0) AS g
      FROM stacked WHERE bad IN (0, 1) AND score IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(b) OVER (PARTITION BY model, period ORDER BY score) AS cb,
               sum(g) OVER (PARTITION BY model, period ORDER BY score) AS cg,
               sum(b) OVER (PARTITION BY model, period) AS tb, sum(g) OVER (PARTITION BY model, period) AS tg FROM h),
d AS (SELECT model, period,
             CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN max(abs(cb * tg - cg * tb))::DOUBLE / (max(tb) * max(tg))::DOUBLE END AS ks,
             CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN sum(b * (2 * cg - g))::DOUBLE / (2.0 * max(tb) * max(tg)) END AS auc
      FROM cum GROUP BY model, period)
SELECT psi.model, psi.period, psi.n, round_even(100.0 * d.ks, 2) AS ks, round_even(100.0 * d.auc, 2) AS auc, psi.psi,
       CASE WHEN psi.psi < 10 THEN 'stable' WHEN psi.psi < 25 THEN 'minor' ELSE 'major' END AS shift
FROM psi LEFT JOIN d ON psi.model = d.model AND psi.period = d.period
"""
