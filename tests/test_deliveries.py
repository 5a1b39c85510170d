"""Deliveries without good or without bad rows, and panels without development months."""

import pytest
from pyspark.sql import functions as F

from scorewatch.functions.expressions import round_half_even
from scorewatch.plans import queries
from scorewatch.sources import catalog, ingest


@pytest.mark.parametrize("kind", ["good", "bad", "none"])
def test_ingest_of_one_sided_deliveries(spark, sf001, scratch, kind):
    rows = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet").where("loan_id < 200")
    unusable = ingest.snapshot_reason(rows).isNotNull()
    good = rows.where(~unusable).dropDuplicates(["loan_id", "period"])
    part = {"good": good, "bad": good.withColumn("bad", F.lit(9)), "none": good.limit(0)}[kind]
    part.write.parquet(f"{scratch}/in")
    out = ingest.ingest_loan_snapshots(spark, f"{scratch}/in", f"{scratch}/table")
    n = part.count()
    assert (out.table.count(), out.quarantine.count()) == {"good": (n, 0), "bad": (0, n), "none": (0, 0)}[kind]


def test_reports_without_development_months(spark, sf001, scratch):
    rows = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet").where("period >= '2020-01-01'")
    rows.write.parquet(f"{scratch}/loan_months.parquet")
    assert queries.monthly_balance(spark, scratch).count() > 0


def test_no_negative_zero(spark):
    row = spark.range(1).select(round_half_even(F.lit(-0.2)).cast("string"), round_half_even(F.lit(-0.001), 2).cast("string"))
    assert tuple(row.first()) == ("0.0", "0.0")
