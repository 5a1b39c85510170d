"""What became of the delivered rows: an account per source file.

The account follows the rules of :mod:`scorewatch.sources.ingest` but carries
only keys and row hashes, so no wide row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.expressions import row_hash
from scorewatch.sources.ingest import snapshot_reason


def delivery_reconciliation(raw: DataFrame) -> DataFrame:
    """One row per source file: its rows, split by what ingestion does with them.

    ``copies`` repeat another row of the file in all columns. Each different
    row is either rejected (unusable), conflicting (its loan-month has several
    latest versions), superseded by another version, or kept. ``late`` ones
    were loaded after the end of the month that follows their period.
    """
    version = ["loaded_at", "source_file", "h1", "h2"]
    rows = raw.select(
        "loan_id", "period", "loaded_at", "source_file",
        row_hash(raw.columns).alias("h1"), row_hash(raw.columns, second=True).alias("h2"),
        snapshot_reason(raw).isNull().alias("good"),
    )
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    # Per loan-month the latest version, with the largest and the smallest hash among its rows.
    latest = distinct.where("good").groupBy("loan_id", "period").agg(
        F.max(F.struct(*version)).alias("top"),
        F.max(F.struct("loaded_at", "source_file", (-F.col("h1")).alias("n1"), (-F.col("h2")).alias("n2"))).alias("low"),
    )
    latest = latest.select(
        "loan_id", "period", "top",
        ((F.col("top.h1") != -F.col("low.n1")) | (F.col("top.h2") != -F.col("low.n2"))).alias("conflict"),
    )
    judged = distinct.where("good").join(latest, ["loan_id", "period"]).select(
        *[F.col(c) for c in ("period", "loaded_at", "source_file", "n")],
        F.when(F.col("conflict"), "conflicting")
        .when(F.struct(*version).eqNullSafe(F.col("top")), "kept")
        .otherwise("superseded")
        .alias("fate"),
    ).unionByName(
        distinct.where("not good").select("period", "loaded_at", "source_file", "n", F.lit("rejected").alias("fate"))
    )
    closed = F.unix_date(F.add_months(F.trunc("period", "month"), 2)).cast("long") * F.lit(86_400_000_000)
    return judged.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        *[F.count_if(F.col("fate") == f).alias(f) for f in ("rejected", "conflicting", "superseded", "kept")],
        F.count_if(F.unix_micros("loaded_at") >= closed).alias("late"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


# Equivalent SQL (DuckDB) for tests
DELIVERY_RECONCILIATION_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM loan_months GROUP BY ALL),
g AS (SELECT *, coalesce(loan_id IS NOT NULL AND period IS NOT NULL AND loaded_at IS NOT NULL AND day(period) = 1
        AND (bad IS NULL OR bad IN (0, 1)) AND (score1 IS NULL OR score1 BETWEEN 0 AND 1000)
        AND (score2 IS NULL OR score2 BETWEEN 0 AND 1000), FALSE) AS good FROM d),
r AS (SELECT *, rank() OVER (PARTITION BY good, loan_id, period ORDER BY loaded_at DESC, source_file DESC) AS place FROM g),
t AS (SELECT *, count(*) FILTER (WHERE place = 1) OVER (PARTITION BY good, loan_id, period) AS tied FROM r)
SELECT source_file, sum(n)::BIGINT AS n_rows, (sum(n) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE NOT good) AS rejected,
       count(*) FILTER (WHERE good AND tied > 1) AS conflicting,
       count(*) FILTER (WHERE good AND tied = 1 AND place > 1) AS superseded,
       count(*) FILTER (WHERE good AND tied = 1 AND place = 1) AS kept,
       count(*) FILTER (WHERE loaded_at >= date_trunc('month', period) + INTERVAL 2 MONTH) AS late,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM t GROUP BY source_file
"""
