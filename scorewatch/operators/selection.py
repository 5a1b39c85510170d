"""Filters, projections and reshaping of the loan panel.

The report slice is built the way Catalyst likes it: a product predicate and
an ``IN`` list of the latest n periods (at most n dates, found by one small
job), both pushed into the Parquet scan, so a period-partitioned panel reads
only the requested months.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import as_text
from scorewatch.operators.binning import (
    DEV_QUANTILES_CTE,
    band,
    band_sql,
    collect_breaks,
    grade_sql,
    risk_grade,
    score_breaks,
)


def filter_products(df: DataFrame, products: Sequence[str | None] | None) -> DataFrame:
    """Rows whose product equals an element of ``products`` exactly.

    None keeps every row, an empty list keeps none. Case and white space
    matter; a null product or a null element matches nothing.
    """
    if products is None:
        return df
    wanted = [p for p in products if p is not None]
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col("product").isin(wanted))


def latest_periods(df: DataFrame, n: int | None) -> DataFrame | None:
    """The n greatest distinct non-null periods of ``df`` (None: all)."""
    if n is None:
        return None
    return (
        df.select("period")
        .where(F.col("period").isNotNull())
        .distinct()
        .orderBy(F.col("period").desc())
        .limit(max(int(n), 0))
    )


def keep_periods(df: DataFrame, periods: DataFrame | None) -> DataFrame:
    """Rows whose period is in a small period set (at most n dates).

    The dates are collected (one small job returning at most n values) and
    applied as an ``IN`` filter, so a panel partitioned by period reads only
    those partitions and Parquet skips other row groups.
    """
    if periods is None:
        return df
    dates = [r[0] for r in periods.collect()]
    if not dates:
        return df.where(F.lit(False))
    return df.where(F.col("period").isin(dates))


def last_n_periods(df: DataFrame, n: int | None) -> DataFrame:
    """Rows whose period is among the latest n distinct periods of ``df``.

    None keeps all periods; n <= 0 keeps nothing. Repeats are kept.
    """
    if n is not None and int(n) <= 0:
        return df.where(F.lit(False))
    return keep_periods(df, latest_periods(df, n))


SLICE_COLUMNS = (
    "loan_id",
    "period",
    "product",
    "balance",
    "lgd",
    "is_sale",
    "bad",
    "score",
    "score_bin",
    "score1",
)


class Portfolio:
    """A loan panel with its development breaks, the input of every report.

    Breaks of all models are fitted once, in a single aggregate job, the first
    time a band or grade is needed, and reused by every report built from it.
    """

    def __init__(
        self,
        panel: DataFrame,
        models: Sequence[str] = config.MODELS,
        dev_start=config.DEV_START,
        dev_end=config.DEV_END,
        breaks: dict[str, list[float | None]] | None = None,
    ):
        self.panel = panel
        self.models = tuple(models)
        self.dev_start = dev_start
        self.dev_end = dev_end
        self._breaks = breaks

    @property
    def breaks(self) -> dict[str, list[float | None]]:
        if self._breaks is None:
            self._breaks = collect_breaks(
                score_breaks(self.panel, self.models, self.dev_start, self.dev_end)
            )
        return self._breaks

    def band(self, model: str, c=None):
        return band(c if c is not None else model, self.breaks.get(model, []))

    def grade(self, c="score1"):
        return risk_grade(c, self.breaks.get("score1", []))

    def slice(
        self,
        products: Sequence[str | None] | None = None,
        last_n: int | None = None,
        model: str = "score1",
        extra: Sequence[str] = (),
        banded: bool = True,
    ) -> DataFrame:
        """Chosen products, the latest n periods of the *unfiltered* panel,
        and the chosen model's score and band as ``score`` and ``score_bin``.

        ``extra`` carries further panel columns (such as model variables).
        Without ``banded`` there is no ``score_bin``, and no breaks are fitted.
        """
        if model not in self.models:
            raise ValueError(f"unknown model '{model}'")
        periods_of = last_n_periods(self.panel, last_n)
        rows = filter_products(periods_of, products)
        return rows.select(
            "loan_id",
            "period",
            "product",
            "balance",
            "lgd",
            "is_sale",
            "bad",
            F.col(model).alias("score"),
            *([self.band(model).alias("score_bin")] if banded else []),
            "score1",
            *[c for c in extra if c not in SLICE_COLUMNS],
        )


def portfolio_slice(
    panel: DataFrame,
    products: Sequence[str | None] | None = None,
    last_n: int | None = None,
    model: str = "score1",
) -> DataFrame:
    """The report slice of ``panel`` (see :class:`Portfolio`)."""
    return Portfolio(panel).slice(products, last_n, model)


def ungraded_loans(portfolio: Portfolio) -> DataFrame:
    """Loan-months without a risk grade: score1 null or outside 0..1000."""
    p = portfolio.panel
    return p.where(portfolio.grade().isNull()).select(
        "loan_id", "period", "product", "score1"
    )


def period_calendar(df: DataFrame, as_of=None) -> DataFrame:
    """period_index (1-based), period: every month from the first period of
    ``df`` to the last complete month before ``as_of``.

    ``as_of`` defaults to the month after the panel's last period, so the
    calendar ends at that period. Months without rows are listed too.
    """
    bounds = df.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    end = F.add_months(F.trunc(F.lit(as_of), "month"), -1) if as_of is not None else F.col("hi")
    months = F.when(
        F.trunc("lo", "month") <= end,
        F.sequence(F.trunc("lo", "month"), end, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.posexplode(months).alias("pos", "period")).select(
        (F.col("pos") + 1).cast("int").alias("period_index"), "period"
    )


_SCORE_NAME = re.compile(r"score[0-9]+\Z")


def score_column_names(columns: Sequence[str]) -> list[str]:
    """Columns whose name ends in 'score' and ASCII digits (case matters)."""
    return [c for c in columns if _SCORE_NAME.search(c)]


def score_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The panel's score columns and the name of each one's band column."""
    rows = [(c, f"{c}_bin") for c in score_column_names(df.columns)]
    schema = T.StructType(
        [
            T.StructField("score_column", T.StringType()),
            T.StructField("band_column", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def unpivot_variables(
    df: DataFrame,
    variables: Sequence[str] = config.APPLICANT_VARIABLES,
    ids: Sequence[str] = ("loan_id", "period"),
) -> DataFrame:
    """One row per input row and variable: ids, variable, value as text.

    Null values are kept, so the output has rows x len(variables) rows.
    """
    wide = df.select(*ids, *[as_text(v).alias(v) for v in variables])
    return wide.unpivot(list(ids), list(variables), "variable", "value")


def product_domain(df: DataFrame) -> DataFrame:
    """Sorted distinct products and periods offered as report choices.

    kind, value, ordinal (1-based, ascending byte order within kind) and
    is_default (the first product). Spark compares strings as UTF-8 bytes.
    """
    products = (
        df.select(F.lit("product").alias("kind"), F.col("product").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    periods = (
        df.select(
            F.lit("period").alias("kind"),
            F.date_format("period", "yyyy-MM-dd").alias("value"),
        )
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("kind").orderBy("value")
    out = products.unionByName(periods).withColumn(
        "ordinal", F.row_number().over(w).cast("int")
    )
    return out.withColumn(
        "is_default", (F.col("kind") == "product") & (F.col("ordinal") == 1)
    )


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests
# --------------------------------------------------------------------------

FILTER_PRODUCTS_SQL = "SELECT * FROM loan_months WHERE product IN ('consumer', 'card')"

LAST_N_PERIODS_SQL = """
SELECT * FROM loan_months WHERE period IN (
  SELECT DISTINCT period FROM loan_months WHERE period IS NOT NULL ORDER BY period DESC LIMIT 12)
"""

PRODUCT_DOMAIN_SQL = """
WITH v AS (
  SELECT DISTINCT 'product' AS kind, product AS value FROM loan_months WHERE product IS NOT NULL
  UNION
  SELECT DISTINCT 'period', strftime(period, '%Y-%m-%d') FROM loan_months WHERE period IS NOT NULL
)
SELECT kind, value, ordinal, kind = 'product' AND ordinal = 1 AS is_default
FROM (SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY value))::INT AS ordinal FROM v)
"""

UNPIVOT_VARIABLES_SQL = """
SELECT loan_id, period, 'sex' AS variable, sex AS value FROM loan_months
UNION ALL SELECT loan_id, period, 'age', age::VARCHAR FROM loan_months
UNION ALL SELECT loan_id, period, 'months_in_residence', months_in_residence::VARCHAR FROM loan_months
UNION ALL SELECT loan_id, period, 'months_in_the_job', months_in_the_job::VARCHAR FROM loan_months
UNION ALL SELECT loan_id, period, 'marital_status', marital_status FROM loan_months
UNION ALL SELECT loan_id, period, 'flag_res_phone', flag_res_phone FROM loan_months
UNION ALL SELECT loan_id, period, 'quant_add_cards', quant_add_cards::VARCHAR FROM loan_months
UNION ALL SELECT loan_id, period, 'profession_code', profession_code FROM loan_months
"""

MODEL_LEVELS_SQL = """
SELECT DISTINCT model, variable, level,
       CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN 'binned' ELSE 'categorical' END AS kind
FROM scorecard_terms WHERE variable <> '(intercept)'
"""

PORTFOLIO_SLICE_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()}
SELECT loan_id, period, product, balance, lgd, is_sale, bad, score1 AS score,
       {band_sql('score1', 'q1')} AS score_bin, score1
FROM loan_months JOIN dev_q ON TRUE
"""

UNGRADED_LOANS_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()}
SELECT loan_id, period, product, score1 FROM loan_months JOIN dev_q ON TRUE
WHERE {grade_sql('score1', 'q1')} IS NULL
"""

PERIOD_CALENDAR_SQL = """
SELECT (row_number() OVER (ORDER BY period))::INT AS period_index, period
FROM (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM loan_months)
"""
