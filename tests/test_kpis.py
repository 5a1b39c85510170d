"""Portfolio figures on small hand-made panels: missing sales, zero balances, exact rounding."""

import datetime as dt

from scorewatch.operators import kpis

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
COLS = "loan_id long, period date, product string, balance long, lgd double, is_sale boolean, score1 int, score2 int"


def test_months_without_sales_and_zero_balance(spark):
    rows = [
        (1, JAN, "card", 5_000_000, 0.3, True, 100, 100),
        (2, JAN, "card", None, 0.3, None, 100, 100),
        (3, FEB, "auto", 1_000, 0.3, False, 100, 100),
        (4, FEB, "auto", -1_000, 0.3, None, 100, 100),
    ]
    df = spark.createDataFrame(rows, COLS)
    sales = {r.period: r.sales_mm for r in kpis.monthly_sales(df).collect()}
    assert sales == {JAN: 5.0}
    summary = {r.period: r for r in kpis.portfolio_kpi_summary(df).collect()}
    assert summary[FEB].sales_mm is None and summary[FEB].balance_mm == 0.0
    assert summary[FEB].risk_index is None  # the balances sum to 0
    assert summary[JAN].n == 2 and summary[JAN].provision_mm == 0.15


def test_millions_round_half_even_exactly(spark):
    # 2,500,005,000 / 1e6 = 2500.005 exactly, a tie at 2 decimals
    rows = [(1, JAN, "card", 2_500_005_000, 0.3, True, 100, 100), (2, FEB, "card", 2_500_015_000, 0.3, True, 100, 100)]
    got = {r.period: r.balance_mm for r in kpis.monthly_balance(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {JAN: 2500.0, FEB: 2500.02}
