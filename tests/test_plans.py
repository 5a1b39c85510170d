"""Plan checks: no Python evaluation, pushed filters, broadcast baselines, stable results."""

import pytest
from pyspark.sql import functions as F

from scorewatch.plans import queries as q
from scorewatch.plans.reports import Monitor
from scorewatch.sources import catalog

PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "ExistingRDD",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["monthly_balance", "latest_kpis", "ks_by_period", "auc_by_period", "score_psi", "variables_psi",
     "model_monitoring_summary", "discrimination_by_product", "score_loans", "assign_groups", "shuffle_rows"],
)
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(q, name)(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES), text


def test_product_filter_reaches_the_scan(spark, sf001):
    mon = Monitor(catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet"))
    text = plan_text(mon.monthly_balance(products=["card"], last_n=12))
    scan = text[text.index("FileScan parquet"):].split("\n")[0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "IsNotNull(product)" in pushed and "In(period" in pushed, scan
    assert "EqualTo(product,card)" in pushed or "= card)" in text, text


def test_scan_reads_only_needed_columns(spark, sf001):
    mon = Monitor(catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet"))
    text = plan_text(mon.monthly_balance())
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "balance" in schema and "remarks" not in schema and "source_file" not in schema


def test_score_baseline_is_broadcast(spark, sf001):
    text = plan_text(q.score_psi(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    a = Monitor(panel.repartition(3)).score_psi().orderBy("period").collect()
    b = Monitor(panel.repartition(11, "loan_id")).score_psi().orderBy("period").collect()
    assert a == b
    ka = Monitor(panel.repartition(5)).ks_by_period().orderBy("period").collect()
    kb = Monitor(panel.coalesce(1)).ks_by_period().orderBy("period").collect()
    assert ka == kb


def test_variable_psi_equals_its_rows_in_variables_psi(spark, sf001):
    mon = Monitor(
        catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet"),
        catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet"),
    )
    allv = mon.variables_psi(model="score2").where(F.col("variable") == "months_in_residence").select("period", "psi")
    one = mon.variable_psi("months_in_residence", model="score2")
    assert sorted(allv.collect()) == sorted(one.collect())
    with pytest.raises(ValueError):
        mon.variable_psi("income", model="score2")


def test_latest_periods_prune_partitions(spark, sf001, scratch):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    panel.write.partitionBy("period").parquet(f"{scratch}/panel")
    stored = catalog.load_portfolio(spark, f"{scratch}/panel")
    df = Monitor(stored).monthly_balance(last_n=3)
    text = plan_text(df)
    scan = text[text.index("FileScan parquet"):].split("\n")[0]
    assert "PartitionFilters: [" in scan and "period" in scan[scan.index("PartitionFilters"):], scan
    assert df.count() == 3
