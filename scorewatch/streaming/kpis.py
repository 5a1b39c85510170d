"""Streaming monthly portfolio figures, updated in place as files arrive.

The stream keeps one small state row per period (row count, exact balance
sums, sales count and provision sum) in Spark's state store; every arriving
row counts, and a late row simply updates its own month. Each micro-batch
writes the full figures table (one row per month) as a new version named by
the batch id, so readers see the latest committed version; a replayed batch
writes the same content again and is skipped when it already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewatch.functions.expressions import round_exact_ratio, round_half_even
from scorewatch.operators.kpis import provision_expr
from scorewatch.sources import schemas
from scorewatch.streaming import batches

KPI_COLUMNS = ("period", "n", "balance_mm", "sales_mm", "provision_mm", "risk_index")
_MONEY = "decimal(20,0)"


def _sums(df: DataFrame) -> DataFrame:
    sale = F.col("is_sale") == F.lit(True)
    return df.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("balance").cast(_MONEY)).alias("s_balance"),
        F.count(F.when(sale, F.lit(1))).alias("n_sales"),
        F.sum(F.when(sale, F.col("balance").cast(_MONEY))).alias("s_sales"),
        F.sum(provision_expr()).alias("s_provision"),
    )


def figures_from_sums(sums: DataFrame) -> DataFrame:
    """The four monthly figures from the running sums, as in the batch report."""
    s_bal = F.coalesce(F.col("s_balance"), F.lit(0).cast(_MONEY))
    s_prov = F.coalesce(F.col("s_provision"), F.lit(0.0))
    return sums.select(
        "period",
        F.col("n").cast("long").alias("n"),
        round_exact_ratio(s_bal, 1_000_000, 2).alias("balance_mm"),
        F.when(
            F.col("n_sales") > 0,
            round_exact_ratio(F.coalesce(F.col("s_sales"), F.lit(0).cast(_MONEY)), 1_000_000, 2),
        ).alias("sales_mm"),
        round_half_even(s_prov / F.lit(1e6), 2).alias("provision_mm"),
        round_half_even(F.try_divide(F.lit(100.0) * s_prov, s_bal.cast("double")), 0).alias("risk_index"),
    )


def read_kpis(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed figures table (empty before the first batch)."""
    _, folder = batches.newest(spark, table_root)
    if folder is None:
        schema = "period date, n bigint, balance_mm double, sales_mm double, provision_mm double, risk_index double"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).select(*KPI_COLUMNS)


def stream_portfolio_kpis(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the figures stream from ``landing`` into ``table_root``."""
    reader = spark.readStream.schema(schemas.LOAN_MONTHS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    sums = _sums(reader.load(landing))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id > batches.newest(batch.sparkSession, table_root)[0]:
            figures_from_sums(batch).repartition(1).write.parquet(batches.new_folder(table_root, batch_id))

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
