"""All dashboard reports for many saved requests at once.

Rather than one slice and fourteen jobs per request, the panel is first
aggregated into small *cells* keyed by (period, product, ...): money sums,
score histograms, band counts and variable-value counts. Their size is set by
the number of distinct periods, products, scores and levels, never by the
number of loans. Each request's scope (its periods and products) is a small
table; joining the cells to it and re-aggregating by request_id
gives every request's reports in one plan per report, with no replication of
loan rows and one scan of the panel per cell table.

Requests for all products are matched on period alone, so every product
value (including a null product) counts for them; listed products match
exactly, and a null entry in a list matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import (
    is_binary_target,
    period_ms,
    psi_shift,
    round_exact_ratio,
    round_half_even,
)
from scorewatch.operators import performance, stability
from scorewatch.operators.kpis import provision_expr
from scorewatch.operators.scorecard import Scorecard
from scorewatch.plans.reports import Monitor

_MONEY = "decimal(20,0)"
RID = "request_id"


@dataclass
class Scope:
    """Which (period, product) pairs each request covers, and its parameters."""

    listed: DataFrame  # request_id, period, product (requests with a product list)
    everything: DataFrame  # request_id, period (requests for all products)
    params: DataFrame  # request_id, model, variable


def distinct_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, members): one request for each different set of parameters, and whom it stands for.

    Order, repeats and nulls in a list of products make no difference.
    ``members`` has every request_id with the ``__first`` that is computed.
    """
    products = F.sort_array(F.array_distinct(F.array_compact("products"))).alias("products")
    keyed = requests.withColumn("__key", F.to_json(F.struct(products, "last_n", "model", "variable")))
    first = keyed.groupBy("__key").agg(F.min(RID).alias("__first"))
    members = keyed.select("__key", RID).join(first, "__key").select(RID, "__first")
    return requests.join(first.select(F.col("__first").alias(RID)), RID, "left_semi"), members


def request_scope(panel: DataFrame, requests: DataFrame) -> Scope:
    """Scope tables of valid requests (request_id, products, last_n, model, variable).

    A request's periods are the latest ``last_n`` distinct periods of the
    whole panel (all when null): requests explode to ranks 1..n and join the
    ranked period list, an equi-join of two small tables.
    """
    periods = panel.select("period").where(F.col("period").isNotNull()).distinct()
    ranked = periods.withColumn("__rank", F.row_number().over(Window.orderBy(F.col("period").desc())))
    n_all = periods.count()  # distinct months: a few hundred at most
    req = requests.select(RID, "products", "last_n", "model", "variable")
    want = F.least(F.coalesce(F.col("last_n"), F.lit(n_all)), F.lit(n_all))
    ranks = req.select(
        RID,
        "products",
        F.explode(
            F.when(want >= 1, F.sequence(F.lit(1), want)).otherwise(F.array().cast("array<int>"))
        ).alias("__rank"),
    )
    req_periods = ranks.join(ranked, "__rank").drop("__rank")
    listed = req_periods.where(F.col("products").isNotNull()).select(
        RID, "period", F.explode("products").alias("product")
    ).where(F.col("product").isNotNull()).distinct()
    everything = req_periods.where(F.col("products").isNull()).select(RID, "period")
    params = req.select(RID, "model", "variable")
    return Scope(listed, everything, params)


def per_request(cells: DataFrame, scope: Scope, keys: Sequence[str] = ()) -> DataFrame:
    """Cells of each request: cells joined to its scope (and ``keys`` of its params)."""
    p = scope.params.select(RID, *keys)
    listed = scope.listed.join(p, RID) if keys else scope.listed
    everything = scope.everything.join(p, RID) if keys else scope.everything
    # Scope tables grow with the number of requests, so no broadcast is forced:
    # adaptive execution broadcasts them when their measured size is small.
    a = cells.join(listed, ["period", "product", *keys])
    b = cells.join(everything, ["period", *keys])
    return a.unionByName(b)


# --------------------------------------------------------------------------
# Cells
# --------------------------------------------------------------------------


def money_cells(panel: DataFrame) -> DataFrame:
    sale = F.col("is_sale") == F.lit(True)
    return panel.groupBy("period", "product").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("balance").cast(_MONEY)).alias("s_balance"),
        F.count(F.when(sale, F.lit(1))).alias("n_sales"),
        F.sum(F.when(sale, F.col("balance").cast(_MONEY))).alias("s_sales"),
        F.sum(provision_expr()).alias("s_provision"),
    )


def sales_grade_cells(panel: DataFrame, grade: Column) -> DataFrame:
    return (
        panel.where(F.col("is_sale") == F.lit(True))
        .groupBy("period", "product", grade.alias("risk_grade"))
        .agg(F.sum(F.col("balance").cast(_MONEY)).alias("s_sales"))
    )


def score_cells(mon: Monitor) -> DataFrame:
    """(period, product, model, score, score_bin): bad, good and row counts,
    score sums for the mean, and the 0/1 target sums for the default rate."""
    stacked = mon.panel.select(
        "period",
        "product",
        "bad",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("model"),
                        F.col(m).alias("score"),
                        mon.portfolio.band(m).alias("score_bin"),
                    )
                    for m in mon.models
                ]
            )
        ),
    )
    ok = is_binary_target("bad")
    scored = ok & F.col("score").isNotNull()
    return stacked.groupBy("period", "product", "model", "score", "score_bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(scored & (F.col("bad") == 1), 1)).alias("b"),
        F.count(F.when(scored & (F.col("bad") == 0), 1)).alias("g"),
        F.count(F.when(ok & (F.col("bad") == 1), 1)).alias("bad1"),
        F.count(F.when(ok, 1)).alias("n01"),
    )


def variable_cells(panel: DataFrame, cards: Mapping[str, Scorecard]) -> DataFrame:
    vals = stability.variable_values(panel, cards, ["period", "product"])
    return vals.groupBy("period", "product", "model", "variable", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


# --------------------------------------------------------------------------
# Reports from cells
# --------------------------------------------------------------------------


def _figures(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    s = cells.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum("s_balance"), F.lit(0).cast(_MONEY)).alias("s_balance"),
        F.sum("n_sales").alias("n_sales"),
        F.coalesce(F.sum("s_sales"), F.lit(0).cast(_MONEY)).alias("s_sales"),
        F.coalesce(F.sum("s_provision"), F.lit(0.0)).alias("s_provision"),
    )
    return s.select(
        *by,
        period_ms("period").alias("period_ms"),
        round_exact_ratio("s_balance", 1_000_000, 2).alias("balance_mm"),
        F.when(F.col("n_sales") > 0, round_exact_ratio("s_sales", 1_000_000, 2)).alias("sales_mm"),
        round_half_even(F.col("s_provision") / F.lit(1e6), 2).alias("provision_mm"),
        round_half_even(
            F.try_divide(F.lit(100.0) * F.col("s_provision"), F.col("s_balance").cast("double")), 0
        ).alias("risk_index"),
    )


def _histogram(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-aggregate score cells to a histogram; non-qualifying rows keep a null score."""
    keyed = cells.withColumn("score", F.when((F.col("b") + F.col("g")) > 0, F.col("score")))
    return keyed.groupBy(*by, "score").agg(
        F.sum("b").cast("long").alias("b"), F.sum("g").cast("long").alias("g")
    )


def _drop_latest(series: DataFrame, lag: int) -> DataFrame:
    w = Window.partitionBy(RID).orderBy(F.col("period").desc())
    return series.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") > lag).drop("__rn")


def _psi(counts: DataFrame, baseline: DataFrame, share_by: Sequence[str], join: Sequence[str]) -> DataFrame:
    """PSI per ``share_by`` group from counts (share_by..., join..., n).

    Shares divide by the group's rows; terms join the baseline's
    (b_<join>..., p_dev) null-safely; values without a baseline row add
    nothing and an empty development band gives +Infinity.
    """
    shares = counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy(*share_by)))
    cond = None
    for c in join:
        e = shares[c].eqNullSafe(baseline[f"b_{c}"])
        cond = e if cond is None else cond & e
    joined = shares.join(baseline, cond, "left")
    terms = joined.select(*share_by, stability.psi_term(F.col("p"), F.col("p_dev")).alias("term"))
    return terms.groupBy(*share_by).agg(
        round_half_even(F.lit(100.0) * F.coalesce(F.sum("term"), F.lit(0.0)), 2).alias("psi")
    )


def dashboard_tables(
    mon: Monitor,
    requests: DataFrame,
    lag: int = config.OUTCOME_LAG,
    cached: list[DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The fourteen report tables of all ``requests``, each keyed by request_id.

    Requests with equal parameters are computed once and share the rows.
    When ``cached`` is a list, the per-request cell tables (small aggregates
    shared by several reports) are persisted and appended to it, so the
    caller can unpersist them after writing; a lost executor only makes Spark
    recompute them from the panel.
    """
    cards = mon.cards

    def keep(df: DataFrame) -> DataFrame:
        if cached is None:
            return df
        df = df.persist()
        cached.append(df)
        return df

    computed, members = distinct_requests(keep(requests))
    computed, members = keep(computed), keep(members)
    scope = request_scope(mon.panel, computed)
    money = keep(per_request(money_cells(mon.panel), scope))
    figures = _figures(money, [RID, "period"])
    sales = per_request(sales_grade_cells(mon.panel, mon.grade("score1")), scope)
    scores = keep(per_request(score_cells(mon), scope, ["model"]))
    variables = keep(per_request(variable_cells(mon.panel, cards), scope, ["model"]))

    out: dict[str, DataFrame] = {}
    out["monthly_balance"] = figures.select(RID, "period", "period_ms", "balance_mm")
    out["monthly_sales"] = figures.where(F.col("sales_mm").isNotNull()).select(RID, "period", "period_ms", "sales_mm")
    out["monthly_provision"] = figures.select(RID, "period", "period_ms", "provision_mm")
    out["monthly_risk_index"] = figures.select(RID, "period", "period_ms", "risk_index")
    out["balance_by_product"] = money.groupBy(RID, "period", "product").agg(
        round_exact_ratio(F.coalesce(F.sum("s_balance"), F.lit(0).cast(_MONEY)), 1_000_000, 0).alias("balance_mm")
    )
    out["sales_by_grade"] = sales.groupBy(RID, "product", "risk_grade").agg(
        round_exact_ratio(F.coalesce(F.sum("s_sales"), F.lit(0).cast(_MONEY)), 1_000_000, 0).alias("sales_mm")
    )

    disc = performance.discrimination(_histogram(scores, [RID, "period"]), [RID, "period"])
    out["ks_by_period"] = disc.select(RID, "period", round_half_even(F.col("ks") * F.lit(100.0), 2).alias("ks"))
    out["auc_by_period"] = disc.select(RID, "period", round_half_even(F.col("auc") * F.lit(100.0), 2).alias("auc"))

    means = scores.groupBy(RID, "period").agg(
        (F.try_divide(F.sum(F.col("score") * F.col("n")), F.sum(F.when(F.col("score").isNotNull(), F.col("n"))))
         / F.lit(1000.0)).alias("pd"),
        F.try_divide(F.sum("bad1").cast("double"), F.sum("n01")).alias("default_rate"),
    )
    pd_rows = means.select(RID, "period", F.lit("pd").alias("series"), round_half_even("pd", 2).alias("value"))
    dr_rows = _drop_latest(means, lag).select(
        RID, "period", F.lit("default_rate").alias("series"), round_half_even("default_rate", 2).alias("value")
    )
    out["backtest"] = pd_rows.unionByName(dr_rows)

    base = mon.score_baseline.select(
        F.col("model").alias("b_model"), F.col("score_bin").alias("b_score_bin"), "p_dev"
    )
    bins = scores.groupBy(RID, "period", "model", "score_bin").agg(F.sum("n").alias("n"))
    psi = _psi(bins, F.broadcast(base), [RID, "period", "model"], ["model", "score_bin"])
    out["score_psi"] = psi.select(RID, "period", "psi", psi_shift("psi", config.PSI_MINOR, config.PSI_MAJOR).alias("shift"))

    pooled = scores.groupBy(RID, "model", "score_bin").agg(F.sum("n").alias("n"))
    prod = pooled.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy(RID))).select(
        RID, F.lit("production").alias("population"), "score_bin", "n", "p"
    )
    dev = scope.params.join(
        mon.score_baseline, "model"
    ).select(RID, F.lit("development").alias("population"), "score_bin", F.col("n_dev").alias("n"), F.col("p_dev").alias("p"))
    out["score_distribution"] = prod.unionByName(dev)

    vbase = mon.variable_baseline.select(
        F.col("model").alias("b_model"), F.col("variable").alias("b_variable"),
        F.col("value").alias("b_value"), "p_dev",
    )
    vcounts = variables.groupBy(RID, "period", "model", "variable", "value").agg(F.sum("n").alias("n"))
    vpsi = _psi(vcounts, vbase, [RID, "period", "model", "variable"], ["model", "variable", "value"])
    out["variables_psi"] = vpsi.select(RID, "period", "variable", "psi")
    chosen = scope.params.select(RID, "variable")
    out["variable_psi"] = vpsi.join(chosen, [RID, "variable"]).select(RID, "period", "psi")

    vpool = variables.join(chosen, [RID, "variable"]).groupBy(RID, "value").agg(F.sum("n").alias("n"))
    vprod = vpool.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy(RID))).select(
        RID, F.lit("production").alias("population"), "value", "n", "p"
    )
    vdev = scope.params.join(
        mon.variable_baseline, ["model", "variable"]
    ).select(RID, F.lit("development").alias("population"), "value", F.col("n_dev").alias("n"), F.col("p_dev").alias("p"))
    out["variable_distribution"] = vprod.unionByName(vdev)
    return {
        name: table.withColumnRenamed(RID, "__first").join(members, "__first").select(*table.columns)
        for name, table in out.items()
    }
