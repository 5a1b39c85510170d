"""Portfolio figures: balance, sales, provision, risk index and counts.

Money is summed exactly as decimal whole units and divided after summing, so
no per-row division or double rounding error enters the reported millions.
All monthly figures of a slice come from one grouped aggregate (one shuffle of
partial aggregates, a few rows per period), however many of them are shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.binning import DEV_QUANTILES_CTE, grade_sql
from scorewatch.sources.schemas import LOAN_MONTHS
from scorewatch.functions.expressions import (
    is_binary_target,
    money_label,
    percent_label,
    period_ms,
    round_exact_ratio,
    round_half_even,
)

_MONEY = "decimal(20,0)"


def provision_expr(
    balance: str = "balance",
    lgd: str = "lgd",
    score_a: str = "score1",
    score_b: str = "score2",
) -> Column:
    """Expected loss: balance x loss rate x mean default probability of two scores.

    Scores are default probabilities times 1000, so the mean probability is
    (a + b) / 2000. Null when any input is null; negative balances give
    negative provisions.
    """
    return (
        F.col(balance).cast("double")
        * F.col(lgd)
        * (F.col(score_a) + F.col(score_b)).cast("double")
        / F.lit(2000.0)
    )


def provision(panel: DataFrame) -> DataFrame:
    """Per row: loan_id, period, balance, lgd, score1, score2, provision."""
    return panel.select(
        "loan_id",
        "period",
        "balance",
        "lgd",
        "score1",
        "score2",
        provision_expr().alias("provision"),
    )


def _monthly_sums(df: DataFrame, provision_col: Column) -> DataFrame:
    sale = F.col("is_sale") == F.lit(True)
    return df.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("balance").cast(_MONEY)), F.lit(0)).alias("s_balance"),
        F.count(F.when(sale, F.lit(1))).alias("n_sales"),
        F.coalesce(
            F.sum(F.when(sale, F.col("balance").cast(_MONEY))), F.lit(0)
        ).alias("s_sales"),
        F.coalesce(F.sum(provision_col), F.lit(0.0)).alias("s_provision"),
    )


def monthly_figures(df: DataFrame, provision_col: Column | None = None) -> DataFrame:
    """The four monthly portfolio figures of a slice, one row per period.

    period, period_ms, n, balance_mm, sales_mm (null without a sale row),
    provision_mm and risk_index (null when the balance is 0).
    """
    prov = provision_col if provision_col is not None else provision_expr()
    sums = _monthly_sums(df, prov)
    return sums.select(
        "period",
        period_ms("period").alias("period_ms"),
        "n",
        round_exact_ratio("s_balance", 1_000_000, 2).alias("balance_mm"),
        F.when(
            F.col("n_sales") > 0, round_exact_ratio("s_sales", 1_000_000, 2)
        ).alias("sales_mm"),
        round_half_even(F.col("s_provision") / F.lit(1e6), 2).alias("provision_mm"),
        round_half_even(
            F.try_divide(
                F.lit(100.0) * F.col("s_provision"), F.col("s_balance").cast("double")
            ),
            0,
        ).alias("risk_index"),
    )


def monthly_balance(slice_df: DataFrame) -> DataFrame:
    """period, period_ms, balance_mm: balance per month in millions, 2 digits."""
    return (
        slice_df.groupBy("period")
        .agg(F.coalesce(F.sum(F.col("balance").cast(_MONEY)), F.lit(0)).alias("s"))
        .select(
            "period",
            period_ms("period").alias("period_ms"),
            round_exact_ratio("s", 1_000_000, 2).alias("balance_mm"),
        )
    )


def monthly_sales(slice_df: DataFrame) -> DataFrame:
    """period, period_ms, sales_mm: balance of new sales; no row without sales."""
    return (
        slice_df.where(F.col("is_sale") == F.lit(True))
        .groupBy("period")
        .agg(F.coalesce(F.sum(F.col("balance").cast(_MONEY)), F.lit(0)).alias("s"))
        .select(
            "period",
            period_ms("period").alias("period_ms"),
            round_exact_ratio("s", 1_000_000, 2).alias("sales_mm"),
        )
    )


def monthly_provision(slice_df: DataFrame) -> DataFrame:
    """period, period_ms, provision_mm: total provision in millions, 2 digits."""
    return (
        slice_df.groupBy("period")
        .agg(F.coalesce(F.sum(provision_expr()), F.lit(0.0)).alias("s"))
        .select(
            "period",
            period_ms("period").alias("period_ms"),
            round_half_even(F.col("s") / F.lit(1e6), 2).alias("provision_mm"),
        )
    )


def monthly_risk_index(slice_df: DataFrame) -> DataFrame:
    """period, period_ms, risk_index: provision as a whole percentage of balance."""
    f = monthly_figures(slice_df)
    return f.select("period", "period_ms", "risk_index")


KPIS = ("balance_mm", "sales_mm", "provision_mm", "risk_index")


def latest_kpis(slice_df: DataFrame) -> DataFrame:
    """Headline tiles: the latest non-null value of each figure with its label."""
    f = monthly_figures(slice_df)
    long = f.unpivot(["period"], list(KPIS), "kpi", "value").where(
        F.col("value").isNotNull()
    )
    latest = long.groupBy("kpi").agg(
        F.max("period").alias("period"), F.max_by("value", "period").alias("value")
    )
    label = F.when(F.col("kpi") == "risk_index", percent_label("value")).otherwise(
        money_label("value")
    )
    return latest.select("kpi", "period", "value", label.alias("label"))


def portfolio_kpi_summary(panel: DataFrame) -> DataFrame:
    """One row per month: n, balance_mm, sales_mm, provision_mm, risk_index."""
    return monthly_figures(panel).select(
        "period", "n", "balance_mm", "sales_mm", "provision_mm", "risk_index"
    )


def balance_by_product(slice_df: DataFrame) -> DataFrame:
    """period, product, balance_mm in whole millions; null product is a group."""
    return (
        slice_df.groupBy("period", "product")
        .agg(F.coalesce(F.sum(F.col("balance").cast(_MONEY)), F.lit(0)).alias("s"))
        .select("period", "product", round_exact_ratio("s", 1_000_000, 0).alias("balance_mm"))
    )


def sales_by_grade(slice_df: DataFrame, grade: Column) -> DataFrame:
    """product, risk_grade, sales_mm pooled over the slice's months."""
    return (
        slice_df.where(F.col("is_sale") == F.lit(True))
        .withColumn("risk_grade", grade)
        .groupBy("product", "risk_grade")
        .agg(F.coalesce(F.sum(F.col("balance").cast(_MONEY)), F.lit(0)).alias("s"))
        .select(
            "product", "risk_grade", round_exact_ratio("s", 1_000_000, 0).alias("sales_mm")
        )
    )


def grade_counts(panel: DataFrame, grade: Column) -> DataFrame:
    """risk_grade, n: loan-months per grade, with a null group when ungraded."""
    return panel.groupBy(grade.alias("risk_grade")).agg(F.count(F.lit(1)).alias("n"))


def default_rate_by_period(panel: DataFrame, model: str = "score1") -> DataFrame:
    """period, model, n, mean_score, bad_rate (bad 0/1 only), unrounded."""
    target = is_binary_target("bad")
    return panel.groupBy("period").agg(
        F.lit(model).alias("model"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(model)).alias("mean_score"),
        F.avg(F.when(target, F.col("bad"))).alias("bad_rate"),
    )


def calibration_by_grade(panel: DataFrame, grade: Column) -> DataFrame:
    """Predicted against observed default rate per risk grade and month."""
    target = is_binary_target("bad")
    g = (
        panel.withColumn("risk_grade", grade)
        .where(F.col("risk_grade").isNotNull())
        .groupBy("period", "risk_grade")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.avg("score1") / F.lit(1000.0)).alias("pd"),
            F.avg(F.when(target, F.col("bad"))).alias("default_rate"),
        )
    )
    return g.withColumn("gap", F.col("default_rate") - F.col("pd"))


def validate_target(panel: DataFrame) -> DataFrame:
    """Per period: class counts and whether KS and AUC are defined.

    Invalid periods are reported as rows rather than stopping the run.
    """
    bad = F.col("bad")
    g = panel.groupBy("period").agg(
        F.count(F.when(bad == 0, 1)).alias("n_good"),
        F.count(F.when(bad == 1, 1)).alias("n_bad"),
        F.count(F.when(bad.isNull(), 1)).alias("n_null"),
        F.count(F.when(bad.isNotNull() & ~bad.isin(0, 1), 1)).alias("n_other"),
    )
    valid = (F.col("n_good") > 0) & (F.col("n_bad") > 0) & (F.col("n_other") == 0)
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("n_other") > 0, F.lit("invalid values"))
        .otherwise(F.lit("one class"))
    )
    return g.select("*", valid.alias("valid"), reason.alias("reason"))


def weighted_count(scenarios: DataFrame) -> DataFrame:
    """period, n_total: requested sample size per scenario month."""
    return scenarios.groupBy("period").agg(
        F.coalesce(F.sum("n"), F.lit(0.0)).alias("n_total")
    )


def weighted_bad_rate(scenarios: DataFrame) -> DataFrame:
    """period, bad_rate_w = round(sum(bad_rate x n)) / sum(n), half to even."""
    ok = F.col("n").isNotNull() & F.col("bad_rate").isNotNull()
    g = scenarios.groupBy("period").agg(
        F.sum(F.when(ok, F.col("bad_rate") * F.col("n"))).alias("bads"),
        F.sum(F.when(ok, F.col("n"))).alias("size"),
    )
    return g.select(
        "period",
        F.try_divide(F.rint("bads"), F.col("size")).alias("bad_rate_w"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """column_name, data_type, n_rows, n_nulls of every column, in one pass.

    A NaN double and an empty string are values, not nulls.
    """
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").alias("n_values"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    return wide.select("__n", stacked).select(
        "column_name",
        "data_type",
        F.col("__n").alias("n_rows"),
        (F.col("__n") - F.col("n_values")).alias("n_nulls"),
    )


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the whole portfolio, for tests
# --------------------------------------------------------------------------

_PROVISION_SQL_EXPR = "balance::DOUBLE * lgd * (score1 + score2)::DOUBLE / 2000.0"

PROVISION_SQL = f"""
SELECT loan_id, period, balance, lgd, score1, score2, {_PROVISION_SQL_EXPR} AS provision
FROM loan_months
"""

MONTHLY_FIGURES_SQL = f"""
SELECT period,
       (epoch(period::TIMESTAMP) * 1000)::BIGINT AS period_ms,
       count(*) AS n,
       round_even(coalesce(sum(balance), 0)::DOUBLE / 1e6, 2) AS balance_mm,
       CASE WHEN count(*) FILTER (WHERE is_sale) > 0
            THEN round_even(coalesce(sum(balance) FILTER (WHERE is_sale), 0)::DOUBLE / 1e6, 2) END AS sales_mm,
       round_even(coalesce(sum({_PROVISION_SQL_EXPR}), 0) / 1e6, 2) AS provision_mm,
       CASE WHEN coalesce(sum(balance), 0) <> 0
            THEN round_even(100.0 * coalesce(sum({_PROVISION_SQL_EXPR}), 0) / sum(balance)::DOUBLE, 0) END AS risk_index
FROM loan_months GROUP BY period
"""

MONTHLY_BALANCE_SQL = f"SELECT period, period_ms, balance_mm FROM ({MONTHLY_FIGURES_SQL})"
MONTHLY_PROVISION_SQL = f"SELECT period, period_ms, provision_mm FROM ({MONTHLY_FIGURES_SQL})"
MONTHLY_RISK_INDEX_SQL = f"SELECT period, period_ms, risk_index FROM ({MONTHLY_FIGURES_SQL})"
MONTHLY_SALES_SQL = f"SELECT period, period_ms, sales_mm FROM ({MONTHLY_FIGURES_SQL}) WHERE sales_mm IS NOT NULL"
PORTFOLIO_KPI_SUMMARY_SQL = (
    f"SELECT period, n, balance_mm, sales_mm, provision_mm, risk_index FROM ({MONTHLY_FIGURES_SQL})"
)

LATEST_KPIS_SQL = f"""
WITH f AS ({MONTHLY_FIGURES_SQL}),
long AS (
  SELECT 'balance_mm' AS kpi, period, balance_mm AS value FROM f
  UNION ALL SELECT 'sales_mm', period, sales_mm FROM f
  UNION ALL SELECT 'provision_mm', period, provision_mm FROM f
  UNION ALL SELECT 'risk_index', period, risk_index FROM f
),
latest AS (SELECT kpi, max(period) AS period, arg_max(value, period) AS value
           FROM long WHERE value IS NOT NULL GROUP BY kpi)
SELECT kpi, period, value,
       CASE WHEN kpi = 'risk_index' THEN format('{{:,.0f}}', value) || ' %'
            ELSE '$' || format('{{:,.2f}}', value) || 'mm' END AS label
FROM latest
"""

BALANCE_BY_PRODUCT_SQL = """
SELECT period, product, round_even(coalesce(sum(balance), 0)::DOUBLE / 1e6, 0) AS balance_mm
FROM loan_months GROUP BY period, product
"""

DEFAULT_RATE_BY_PERIOD_SQL = """
SELECT period, 'score1' AS model, count(*) AS n, avg(score1) AS mean_score,
       avg(bad) FILTER (WHERE bad IN (0, 1)) AS bad_rate
FROM loan_months GROUP BY period
"""

VALIDATE_TARGET_SQL = """
WITH c AS (
  SELECT period,
         count(*) FILTER (WHERE bad = 0) AS n_good,
         count(*) FILTER (WHERE bad = 1) AS n_bad,
         count(*) FILTER (WHERE bad IS NULL) AS n_null,
         count(*) FILTER (WHERE bad NOT IN (0, 1)) AS n_other
  FROM loan_months GROUP BY period)
SELECT *, n_good > 0 AND n_bad > 0 AND n_other = 0 AS valid,
       CASE WHEN n_good > 0 AND n_bad > 0 AND n_other = 0 THEN NULL
            WHEN n_other > 0 THEN 'invalid values' ELSE 'one class' END AS reason
FROM c
"""

WEIGHTED_COUNT_SQL = """
SELECT period, coalesce(sum(n), 0.0) AS n_total FROM scenarios GROUP BY period
"""

WEIGHTED_BAD_RATE_SQL = """
SELECT period,
       CASE WHEN sum(n) FILTER (WHERE n IS NOT NULL AND bad_rate IS NOT NULL) <> 0 THEN
         round_even(sum(bad_rate * n) FILTER (WHERE n IS NOT NULL AND bad_rate IS NOT NULL), 0)
         / sum(n) FILTER (WHERE n IS NOT NULL AND bad_rate IS NOT NULL) END AS bad_rate_w
FROM scenarios GROUP BY period
"""

SALES_BY_GRADE_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()}
SELECT product, {grade_sql('score1', 'q1')} AS risk_grade,
       round_even(coalesce(sum(balance), 0)::DOUBLE / 1e6, 0) AS sales_mm
FROM loan_months JOIN dev_q ON TRUE WHERE is_sale GROUP BY ALL
"""

CALIBRATION_BY_GRADE_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
g AS (SELECT *, {grade_sql('score1', 'q1')} AS risk_grade FROM loan_months JOIN dev_q ON TRUE)
SELECT period, risk_grade, count(*) AS n, avg(score1) / 1000.0 AS pd,
       avg(bad) FILTER (WHERE bad IN (0, 1)) AS default_rate,
       avg(bad) FILTER (WHERE bad IN (0, 1)) - avg(score1) / 1000.0 AS gap
FROM g WHERE risk_grade IS NOT NULL GROUP BY period, risk_grade
"""


def profile_sql(table: str, schema) -> str:
    """DuckDB SQL profiling every column of ``table`` (for tests)."""
    parts = [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) AS n_rows, count(*) - count(\"{f.name}\") AS n_nulls FROM {table}"
        for f in schema.fields
    ]
    return "\nUNION ALL\n".join(parts)

PROFILE_COLUMNS_SQL = profile_sql("loan_months", LOAN_MONTHS)
