"""Loans followed over their months: grade moves, default curves, restated figures,
the parts of a provision's change, and training rows of behavioural scorecards.

All of them read raw snapshot deliveries and count each loan-month once, by
the rules of :mod:`scorewatch.sources.ingest`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch import config
from scorewatch.functions.expressions import round_exact_ratio, round_half_even
from scorewatch.operators.binning import DEV_QUANTILES_CTE, grade_sql
from scorewatch.operators.kpis import provision_expr
from scorewatch.sources.ingest import INGEST_LOAN_SNAPSHOTS_SQL, clean_columns, snapshot_reason, version_views

_MONEY = "decimal(20,0)"


def grade_migration(raw: DataFrame, grade: Column) -> DataFrame:
    """period, product, from_grade, to_grade, n, share: moves between the grades of neighbouring months.

    A move pairs a loan's month with its next calendar month; ``period`` and
    ``product`` are the later one's. A loan that misses a month makes no move
    across the gap. Null grades and products are groups of their own, and
    ``share`` is a move's part of all moves from the same grade.
    """
    graded = clean_columns(raw, "product", "score1").withColumn("grade", grade)
    months = Window.partitionBy("loan_id").orderBy("period")
    before = F.lag(F.struct("period", "grade")).over(months)
    moves = graded.withColumn("before", before).where(F.col("before.period") == F.add_months("period", -1))
    counts = moves.groupBy(
        "period", "product", F.col("before.grade").alias("from_grade"), F.col("grade").alias("to_grade")
    ).agg(F.count(F.lit(1)).alias("n"))
    start = Window.partitionBy("period", "product", "from_grade")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(start))


def _months_between(later: Column, earlier: Column) -> Column:
    months = lambda d: F.year(d) * 12 + F.month(d)
    return (months(later) - months(earlier)).cast("int")


def vintage_default_curves(raw: DataFrame) -> DataFrame:
    """cohort, months_on_book, loans, defaulted, default_rate for every age a cohort has reached.

    A loan belongs to the cohort of its first month and defaults once, in its
    first month with bad = 1. It stays in ``loans`` after leaving the panel.
    """
    loans = clean_columns(raw, "bad").groupBy("loan_id").agg(
        F.min("period").alias("cohort"),
        F.min(F.when(F.col("bad") == 1, F.col("period"))).alias("default"),
        F.max("period").alias("last"),
    )
    # One row for each cohort and age at default (null: none): small, whatever the number of loans.
    ages = loans.groupBy("cohort", _months_between(F.col("default"), F.col("cohort")).alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.max("last").alias("last")
    )
    cohorts = ages.groupBy("cohort").agg(F.sum("n").alias("loans"), F.max("last").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    grid = cohorts.select(
        "cohort", "loans", F.explode(F.sequence(F.lit(0), _months_between(F.col("last"), F.col("cohort")))).alias("age")
    )
    so_far = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(ages.select("cohort", "age", "n"), ["cohort", "age"], "left").select(
        "cohort",
        F.col("age").alias("months_on_book"),
        "loans",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("defaulted"),
    ).withColumn("default_rate", F.col("defaulted") / F.col("loans"))


def restated_portfolio_kpis(raw: DataFrame) -> DataFrame:
    """Each month's figures as first closed next to those known now, and how many loan-months changed.

    A month closes at the end of the month after it: the closed view holds
    what had been loaded by then. ``late`` loan-months came after that,
    ``restated`` ones differ in more than when and from which file they came.
    """
    midnight = F.unix_date(F.add_months("period", 2)).cast("long") * F.lit(86_400_000_000)  # UTC, in microseconds
    priced = raw.withColumn("provision", provision_expr())
    views = {"closed": F.unix_micros("loaded_at") < midnight, "now": F.lit(True)}
    loans = version_views(priced, ["balance", "provision"], views)
    both = F.col("closed").isNotNull() & F.col("now").isNotNull()
    differ = (F.col("closed.h1") != F.col("now.h1")) | (F.col("closed.h2") != F.col("now.h2"))
    sums = [
        F.count("closed").alias("n_closed"),
        F.count("now").alias("n_now"),
        F.count_if(F.col("closed").isNull()).alias("late"),
        F.count_if(both & differ).alias("restated"),
    ]
    for view in views:
        sums += [
            F.coalesce(F.sum(F.col(view)["balance"].cast(_MONEY)), F.lit(0)).alias(f"balance_{view}"),
            F.coalesce(F.sum(F.col(view)["provision"]), F.lit(0.0)).alias(f"provision_{view}"),
        ]
    months = loans.where("closed is not null or now is not null").groupBy("period").agg(*sums)
    amount = lambda view, value: F.when(F.col(f"n_{view}") > 0, value)
    return months.select(
        "period", "n_closed", "n_now", "late", "restated",
        *[amount(v, round_exact_ratio(f"balance_{v}", 1_000_000, 2)).alias(f"balance_{v}_mm") for v in views],
        *[amount(v, round_half_even(F.col(f"provision_{v}") / F.lit(1e6), 2)).alias(f"provision_{v}_mm") for v in views],
    )


def provision_bridge(raw: DataFrame) -> DataFrame:
    """Each month's provision led over from the month before, in millions.

    ``opening_mm`` plus the parts gives ``closing_mm``: loans that came and
    went, and for loans in both months the effect of balances, then of loss
    rates, then of scores. Loans without a provision in one of the months are
    ``unpriced_mm``. Months are those of the panel, so a missing month is skipped.
    """
    loans = clean_columns(raw, "balance", "lgd", "score1", "score2").select(
        "loan_id", "period", F.col("balance").cast("double").alias("b"), F.col("lgd").alias("l"),
        ((F.col("score1") + F.col("score2")) / F.lit(2000.0)).alias("p"), provision_expr().alias("v"),
    )
    months = Window.partitionBy("loan_id").orderBy("period")
    pairs = loans.select(
        "period", "b", "l", "p", "v",
        F.lag(F.struct("period", "b", "l", "p", "v")).over(months).alias("old"),
        F.lead("period").over(months).alias("after"),
    )
    old = lambda c: F.col(f"old.{c}")
    priced = F.col("v").isNotNull() & old("v").isNotNull()
    either = lambda c: F.coalesce(c, F.lit(0.0))
    part = lambda cond, value: F.sum(F.when(cond, value).otherwise(0.0))
    # Few rows, whatever the number of loans: which months of the panel come next is decided on them.
    cells = pairs.groupBy("period", old("period").alias("before"), "after").agg(
        F.sum(either(F.col("v"))).alias("closing"),
        part(priced, (F.col("b") - old("b")) * old("l") * old("p")).alias("balance"),
        part(priced, F.col("b") * (F.col("l") - old("l")) * old("p")).alias("lgd"),
        part(priced, F.col("b") * F.col("l") * (F.col("p") - old("p"))).alias("score"),
        part(~priced, either(F.col("v")) - either(old("v"))).alias("unpriced"),
    )
    panel = F.collect_set("period").over(Window.partitionBy())
    cells = cells.withColumn("panel", panel).select(
        "*",
        F.col("before").eqNullSafe(F.array_max(F.filter("panel", lambda x: x < F.col("period")))).alias("stayed"),
        F.col("after").eqNullSafe(F.array_min(F.filter("panel", lambda x: x > F.col("period")))).alias("stays"),
    )
    parts = ("balance", "lgd", "score", "unpriced")
    totals = cells.groupBy("period").agg(
        F.sum("closing").alias("closing"),
        part(~F.col("stayed"), F.col("closing")).alias("new"),
        part(~F.col("stays"), F.col("closing")).alias("leaving"),
        *[part(F.col("stayed"), F.col(c)).alias(c) for c in parts],
    )
    in_order = Window.orderBy("period")
    bridge = totals.select(
        "period", F.lag("closing").over(in_order).alias("opening"), "new",
        (F.lit(0.0) - F.lag("leaving").over(in_order)).alias("gone"), *parts, "closing",
    ).where("opening is not null")
    return bridge.select("period", *[(F.col(c) / F.lit(1e6)).alias(f"{c}_mm") for c in bridge.columns[1:]])


HISTORY_MONTHS = 6


def latest_clean_period(raw: DataFrame) -> _dt.date | None:
    """Latest month of the clean panel. Normally only that month is read in full."""
    good = raw.where(snapshot_reason(raw).isNull())
    last = good.agg(F.max("period")).first()[0]
    while last is not None and clean_columns(raw.where(F.col("period") == F.lit(last)), "bad").isEmpty():
        last = good.where(F.col("period") < F.lit(last)).agg(F.max("period")).first()[0]
    return last


def behaviour_training_table(raw: DataFrame, wait: int = config.OUTCOME_LAG) -> DataFrame:
    """A row for each performing loan-month that is old enough to have an outcome.

    The features cover the loan's last six calendar months, the observed one
    included; ``target`` tells whether it defaults in the ``wait`` months
    after. Only ``target`` looks ahead. A loan that leaves without default has
    target 0.
    """
    loans = clean_columns(raw, "product", "bad", "score1", "score2", "balance").withColumn(
        "month", F.year("period") * 12 + F.month("period")
    )
    loan = Window.partitionBy("loan_id").orderBy("month")
    past, ahead = loan.rangeBetween(1 - HISTORY_MONTHS, 0), loan.rangeBetween(1, wait)
    first = F.min("month").over(loan.rangeBetween(Window.unboundedPreceding, 0))
    is_bad = F.when(F.col("bad") == 1, 1).otherwise(0)
    rows = loans.select(
        "loan_id", "period", "product", "bad",
        (F.col("month") - first).alias("months_on_book"),
        F.count(F.lit(1)).over(past).cast("int").alias("months_seen"),
        F.sum(is_bad).over(past).cast("int").alias("past_bad"),
        F.avg("score1").over(past).alias("score1_mean"),
        F.max("score1").over(past).alias("score1_max"),
        F.avg("score2").over(past).alias("score2_mean"),
        F.max("score2").over(past).alias("score2_max"),
        F.avg("balance").over(past).alias("balance_mean"),
        F.coalesce(F.max(is_bad).over(ahead), F.lit(0)).alias("target"),
    )
    latest = F.add_months(F.lit(latest_clean_period(raw)).cast("date"), -wait)
    return rows.where((F.col("bad") == 0) & (F.col("period") <= latest)).drop("bad")


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests
# --------------------------------------------------------------------------

GRADE_MIGRATION_SQL = f"""
WITH {DEV_QUANTILES_CTE.strip()},
clean AS ({INGEST_LOAN_SNAPSHOTS_SQL}),
g AS (SELECT loan_id, period, product, {grade_sql('score1', 'q1')} AS grade FROM clean JOIN dev_q ON TRUE),
m AS (SELECT b.period, b.product, a.grade AS from_grade, b.grade AS to_grade, count(*) AS n
      FROM g a JOIN g b ON a.loan_id = b.loan_id AND b.period = a.period + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY period, product, from_grade) AS share FROM m
"""

VINTAGE_DEFAULT_CURVES_SQL = f"""
WITH clean AS ({INGEST_LOAN_SNAPSHOTS_SQL}),
l AS (SELECT loan_id, min(period) AS cohort, min(period) FILTER (WHERE bad = 1) AS d FROM clean GROUP BY loan_id),
k AS (SELECT cohort, count(*) AS loans FROM l GROUP BY cohort),
grid AS (SELECT cohort, loans, i::INT AS months_on_book
         FROM k, range(0, 1200) r(i)
         WHERE i <= date_diff('month', cohort, (SELECT max(period) FROM clean)))
SELECT *, defaulted / loans AS default_rate FROM (
  SELECT cohort, months_on_book, loans,
         (SELECT count(*) FROM l WHERE l.cohort = g.cohort AND date_diff('month', l.cohort, l.d) <= g.months_on_book) AS defaulted
  FROM grid g)
"""

_RESTATED_ROWS_SQL = INGEST_LOAN_SNAPSHOTS_SQL.replace(
    "WHERE loan_id", "WHERE loaded_at < period + INTERVAL 2 MONTH AND loan_id"
)
_FIGURES_SQL = """count(*) AS n, round_even(coalesce(sum(balance), 0) / 1e6, 2) AS balance,
       round_even(coalesce(sum(balance * lgd * (score1 + score2) / 2000), 0) / 1e6, 2) AS provision"""

RESTATED_PORTFOLIO_KPIS_SQL = f"""
WITH now AS ({INGEST_LOAN_SNAPSHOTS_SQL}), closed AS ({_RESTATED_ROWS_SQL}),
n AS (SELECT period, {_FIGURES_SQL} FROM now GROUP BY period),
c AS (SELECT period, {_FIGURES_SQL} FROM closed GROUP BY period),
l AS (SELECT period, count(*) AS late FROM now ANTI JOIN closed USING (loan_id, period) GROUP BY period),
same AS (SELECT period, count(*) AS n FROM (
           SELECT * EXCLUDE (loaded_at, source_file) FROM now INTERSECT
           SELECT * EXCLUDE (loaded_at, source_file) FROM closed) GROUP BY period),
both_ AS (SELECT period, count(*) AS n FROM now SEMI JOIN closed USING (loan_id, period) GROUP BY period)
SELECT period, coalesce(c.n, 0) AS n_closed, coalesce(n.n, 0) AS n_now, coalesce(late, 0) AS late,
       coalesce(both_.n, 0) - coalesce(same.n, 0) AS restated, c.balance AS balance_closed_mm, n.balance AS balance_now_mm,
       c.provision AS provision_closed_mm, n.provision AS provision_now_mm
FROM n FULL JOIN c USING (period) LEFT JOIN l USING (period) LEFT JOIN same USING (period) LEFT JOIN both_ USING (period)
"""

PROVISION_BRIDGE_SQL = f"""
WITH clean AS ({INGEST_LOAN_SNAPSHOTS_SQL}),
m AS (SELECT period, lag(period) OVER (ORDER BY period) AS before FROM (SELECT DISTINCT period FROM clean)),
v AS (SELECT loan_id, period, balance::DOUBLE AS b, lgd AS l, (score1 + score2) / 2000 AS p, b * l * p AS v FROM clean),
new AS (SELECT m.before, v.* FROM v JOIN m USING (period) WHERE m.before IS NOT NULL),
old AS (SELECT m.period AS later, v.* FROM v JOIN m ON v.period = m.before),
j AS (SELECT coalesce(n.period, o.later) AS period, n.loan_id IS NULL AS gone, o.loan_id IS NULL AS came,
             n.v * o.v IS NOT NULL AS priced, coalesce(n.v, 0) AS v1, coalesce(o.v, 0) AS v0,
             n.b AS b1, n.l AS l1, n.p AS p1, o.b AS b0, o.l AS l0, o.p AS p0
      FROM new n FULL JOIN old o ON n.loan_id = o.loan_id AND n.period = o.later)
SELECT period, sum(v0) / 1e6 AS opening_mm,
       coalesce(sum(v1) FILTER (WHERE came), 0) / 1e6 AS new_mm, coalesce(-sum(v0) FILTER (WHERE gone), 0) / 1e6 AS gone_mm,
       coalesce(sum((b1 - b0) * l0 * p0) FILTER (WHERE priced), 0) / 1e6 AS balance_mm,
       coalesce(sum(b1 * (l1 - l0) * p0) FILTER (WHERE priced), 0) / 1e6 AS lgd_mm,
       coalesce(sum(b1 * l1 * (p1 - p0)) FILTER (WHERE priced), 0) / 1e6 AS score_mm,
       coalesce(sum(v1 - v0) FILTER (WHERE NOT (priced OR came OR gone)), 0) / 1e6 AS unpriced_mm,
       sum(v1) / 1e6 AS closing_mm
FROM j GROUP BY period
"""

BEHAVIOUR_TRAINING_TABLE_SQL = f"""
WITH clean AS ({INGEST_LOAN_SNAPSHOTS_SQL}),
o AS (SELECT * FROM clean
      WHERE bad = 0 AND period <= (SELECT max(period) FROM clean) - INTERVAL {config.OUTCOME_LAG} MONTH)
SELECT o.loan_id, o.period, any_value(o.product) AS product,
       date_diff('month', min(h.period), o.period)::INT AS months_on_book,
       count(*) FILTER (WHERE past)::INT AS months_seen, count(*) FILTER (WHERE past AND h.bad = 1)::INT AS past_bad,
       avg(h.score1) FILTER (WHERE past) AS score1_mean, max(h.score1) FILTER (WHERE past) AS score1_max,
       avg(h.score2) FILTER (WHERE past) AS score2_mean, max(h.score2) FILTER (WHERE past) AS score2_max,
       avg(h.balance) FILTER (WHERE past) AS balance_mean,
       (count(*) FILTER (WHERE h.bad = 1 AND h.period > o.period
          AND h.period <= o.period + INTERVAL {config.OUTCOME_LAG} MONTH) > 0)::INT AS target
FROM o JOIN (SELECT * FROM clean) h ON h.loan_id = o.loan_id,
     LATERAL (SELECT h.period <= o.period AND h.period > o.period - INTERVAL {HISTORY_MONTHS} MONTH AS past)
GROUP BY o.loan_id, o.period
"""
