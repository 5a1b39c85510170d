"""Branches compared by the defaults that their loans' grades lead one to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import safe_ratio
from scorewatch.operators.binning import DEV_QUANTILES_CTE, grade_sql
from scorewatch.sources.ingest import INGEST_LOAN_SNAPSHOTS_SQL, clean_columns


def branch_default_ratio(raw: DataFrame, grade: Column, lag: int = config.OUTCOME_LAG) -> DataFrame:
    """branch_id, n, defaults, expected, ratio, z over months whose outcomes are known.

    A loan-month is expected to default at the rate of all loan-months with its
    period and grade (ungraded ones are a group). ``ratio`` above 1 means more
    defaults than the grades explain, and ``z`` by how many standard deviations.
    The latest ``lag`` months are left out.
    """
    cells = clean_columns(raw, "branch_id", "bad", "score1").groupBy("branch_id", "period", grade.alias("grade")).agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bads")
    )
    groups = cells.groupBy("period", "grade").agg(F.sum("n").alias("all_n"), F.sum("bads").alias("all_bads"))
    # A few rows for each month, so they are ranked in one place.
    groups = groups.withColumn("age", F.dense_rank().over(Window.orderBy(F.desc("period"))))
    rates = groups.where((F.col("age") > lag) & (F.col("all_n") > 0)).select(
        F.col("period").alias("p"), F.col("grade").alias("g"), (F.col("all_bads") / F.col("all_n")).alias("rate")
    )
    used = cells.where("n > 0").join(rates, (F.col("period") == F.col("p")) & F.col("grade").eqNullSafe(F.col("g")))
    branches = used.groupBy("branch_id").agg(
        F.sum("n").alias("n"),
        F.sum("bads").alias("defaults"),
        F.sum(F.col("n") * F.col("rate")).alias("expected"),
        F.sum(F.col("n") * F.col("rate") * (F.lit(1.0) - F.col("rate"))).alias("variance"),
    )
    return branches.select(
        "branch_id", "n", "defaults", "expected",
        safe_ratio(F.col("defaults"), F.col("expected")).alias("ratio"),
        safe_ratio(F.col("defaults") - F.col("expected"), F.sqrt("variance")).alias("z"),
    )


# Equivalent SQL (DuckDB) for tests
BRANCH_DEFAULT_RATIO_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
clean AS ({INGEST_LOAN_SNAPSHOTS_SQL}),
old AS (SELECT DISTINCT period FROM clean ORDER BY period DESC OFFSET {config.OUTCOME_LAG}),
used AS (SELECT branch_id, bad, avg(bad) OVER (PARTITION BY period, {grade_sql('score1', 'q1')}) AS r
         FROM clean SEMI JOIN old USING (period) JOIN dev_q ON TRUE WHERE bad IS NOT NULL)
SELECT branch_id, count(*) AS n, sum(bad)::BIGINT AS defaults, sum(r) AS expected,
       sum(bad) / nullif(sum(r), 0) AS ratio, (sum(bad) - sum(r)) / nullif(sqrt(sum(r * (1 - r))), 0) AS z
FROM used GROUP BY branch_id
"""
