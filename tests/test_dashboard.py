"""The all-requests dashboard equals each request's own reports."""

import pytest
from pyspark.sql import functions as F

from scorewatch.plans import jobs
from scorewatch.plans.dashboard import dashboard_tables, distinct_requests
from scorewatch.plans.reports import Monitor
from scorewatch.sources import catalog, schemas


def _norm(rows):
    return sorted(
        (tuple((k, round(v, 9) if isinstance(v, float) else v) for k, v in sorted(r.items())) for r in rows),
        key=repr,
    )


@pytest.fixture(scope="module")
def setup(spark, sf001):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    # made-up saved requests, including a null list entry and an empty list
    requests = spark.createDataFrame(
        [
            (1, None, "a", None, None, "score1", "age"),
            (2, None, "b", ["card", "Card", None], 3, "score2", "months_in_residence"),
            (3, None, "c", [], 12, "score1", "marital_status"),
            (4, None, "d", ["auto", "sme"], 1, "score1", "quant_add_cards"),
            (5, None, "e", ["sme", None, "auto", "sme"], 1, "score1", "quant_add_cards"),  # as the one before
        ],
        schemas.REPORT_REQUESTS,
    )
    return Monitor(panel, terms), requests


def test_cells_equal_per_request_reports(spark, setup):
    mon, requests = setup
    tables = {k: v.collect() for k, v in dashboard_tables(mon, requests).items()}
    for p in requests.collect():
        products = list(p.products) if p.products is not None else None
        expected = jobs.dashboard_reports(mon, products, p.last_n, p.model, p.variable)
        for name, df in expected.items():
            got = [r.asDict() for r in tables[name] if r.request_id == p.request_id]
            for r in got:
                r.pop("request_id")
            assert _norm(got) == _norm([r.asDict() for r in df.collect()]), (name, p.request_id)


def test_equal_requests_are_computed_once(setup):
    computed, members = distinct_requests(setup[1])
    assert sorted(r.request_id for r in computed.collect()) == [1, 2, 3, 4]
    assert {tuple(r) for r in members.collect()} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)}


def test_resolved_requests_drive_the_refresh(spark, sf001, scratch):
    panel = catalog.load_portfolio(spark, f"{sf001}/loan_months.parquet")
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    requests = catalog.load_report_requests(spark, f"{sf001}/report_requests.parquet")
    refreshed = jobs.dashboard_refresh(spark, panel, terms, requests, scratch)
    out = refreshed.collect()
    assert sorted(r.report for r in out) == sorted(jobs.DASHBOARD_REPORTS)
    valid = {r.request_id for r in jobs.resolve_report_requests(requests, panel, terms).where("valid").collect()}
    ks = spark.read.parquet([r.path for r in out if r.report == "ks_by_period"][0])
    assert {r.request_id for r in ks.select("request_id").distinct().collect()} <= valid
    assert ks.where(F.col("request_id").isin([9_999_999])).count() == 0
    # Read back as one table, the reports keep their rows and figures.
    long = jobs.read_dashboard(spark, refreshed)
    got = {tuple(r) for r in long.where("report = 'ks_by_period'").select("request_id", "period", "measure").collect()}
    assert got == {tuple(r) for r in ks.select("request_id", "period", "ks").collect()}
    assert {r.report for r in long.select("report").distinct().collect()} == set(jobs.DASHBOARD_REPORTS)
