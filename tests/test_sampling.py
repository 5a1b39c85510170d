"""Keyed sampling: exact sizes, bounds on random counts, independence of partitioning."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewatch.operators import sampling

JAN = dt.date(2019, 1, 1)


@pytest.fixture(scope="module")
def rows(spark):
    """2,000 invented rows, every tenth stored twice (exact copies), a few odd labels."""
    data = []
    for i in range(2000):
        bad = None if i % 97 == 0 else (9 if i % 211 == 0 else int(i % 5 == 0))
        r = (i, JAN, "F" if i % 2 else "M", i % 150, bad)
        data.append(r)
        if i % 10 == 0:
            data.append(r)
    return spark.createDataFrame(data, "loan_id long, period date, sex string, months int, bad int")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_development_sample_exact_and_stable(spark, rows):
    cond = (F.col("sex") == "F") & (F.col("months") > 36)
    a = sampling.development_sample(rows.repartition(3), cond, 300, 7, ["loan_id", "period"])
    b = sampling.development_sample(rows.repartition(7), cond, 300, 7, ["loan_id", "period"])
    ra, rb = sorted_rows(a), sorted_rows(b)
    assert len(ra) == 300 and ra == rb
    cand = {}
    for r in rows.where(cond).collect():
        cand[tuple(r)] = cand.get(tuple(r), 0) + 1
    seen = {}
    for r in ra:
        seen[r] = seen.get(r, 0) + 1
    assert all(seen[r] <= cand[r] for r in seen)


def test_development_sample_large_n_path(spark, rows):
    cond = F.col("sex") == "M"
    a = sampling.development_sample(rows, cond, 500, 7, ["loan_id", "period"], small=10)
    b = sampling.development_sample(rows, cond, 500, 7, ["loan_id", "period"])
    assert sorted_rows(a) == sorted_rows(b)


def test_development_sample_fails_when_short(spark, rows):
    with pytest.raises(sampling.SampleError):
        sampling.development_sample(rows, F.col("months") < 2, 10_000, 7, ["loan_id", "period"])


def test_shuffle_ranks(spark, rows):
    a = sampling.shuffle_rows(rows.repartition(2), 5, ["loan_id", "period"], buckets=16)
    b = sampling.shuffle_rows(rows.repartition(5), 5, ["loan_id", "period"], buckets=16)
    ranks = sorted(r.shuffle_rank for r in a.collect())
    assert ranks == list(range(1, rows.count() + 1))
    key = ["shuffle_rank", "loan_id"]
    assert [tuple(r) for r in a.select(*key).orderBy("shuffle_rank").collect()] == [
        tuple(r) for r in b.select(*key).orderBy("shuffle_rank").collect()
    ]
    assert sorted_rows(a.drop("shuffle_rank")) == sorted_rows(rows)


def test_shuffle_spreads_copies(spark):
    rows = spark.createDataFrame([(i % 2,) for i in range(200)], "id long")
    order = [r.id for r in sampling.shuffle_rows(rows, 5, ["id"]).orderBy("shuffle_rank").collect()]
    assert sorted(order) == [0] * 100 + [1] * 100
    assert sum(a != b for a, b in zip(order, order[1:], strict=False)) > 60


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.5, 1.0])
def test_flip_labels(spark, rows, rate):
    keyed = rows.withColumn("rid", F.monotonically_increasing_id())
    out = sampling.flip_labels(keyed, rate, 3, ["rid"])
    j = keyed.alias("a").join(out.alias("b"), "rid")
    n01 = keyed.where(F.col("bad").isin(0, 1)).count()
    flipped = j.where(F.col("a.bad") != F.col("b.bad")).count()
    assert abs(flipped - n01 * rate) <= 4 * math.sqrt(n01 * rate * (1 - rate)) + 1
    kept = j.where(~F.col("a.bad").isin(0, 1) | F.col("a.bad").isNull())
    assert kept.where(~F.col("a.bad").eqNullSafe(F.col("b.bad"))).count() == 0


def test_assign_groups_bounds_and_copies(spark, rows):
    weights = {"consumer": 2.0, "card": math.sqrt(3), "auto": math.sqrt(2), "sme": 1.0}
    a = sampling.assign_groups(rows.repartition(4), weights, 11, ["loan_id", "period"])
    b = sampling.assign_groups(rows.repartition(9), weights, 11, ["loan_id", "period"])
    assert sorted_rows(a) == sorted_rows(b)
    n = rows.count()
    total = sum(weights.values())
    counts = {r.group: r["count"] for r in a.groupBy("group").count().collect()}
    for g, w in weights.items():
        q = w / total
        assert abs(counts.get(g, 0) - n * q) <= 4 * math.sqrt(n * q * (1 - q)) + 1
    # copies of one stored row draw independently: some pairs land in different groups
    pairs = a.where(F.col("loan_id") % 10 == 0).groupBy("loan_id").agg(F.countDistinct("group").alias("k"))
    assert pairs.where("k > 1").count() > 0


def test_resample_exact_class_counts(spark, rows):
    app = rows.where(F.col("bad").isin(0, 1)).dropDuplicates(["loan_id"])
    out = sampling.resample_to_rate(app, 1000, 0.123, 0.1, 42, ["loan_id"])
    counts = {r.bad: r["count"] for r in out.groupBy("bad").count().collect()}
    assert counts == {1: 23, 0: 977}
    assert out.select("draw_id").distinct().count() == 1000
    assert out.drop("draw_id").join(app, app.columns, "left_anti").count() == 0


def test_scenario_panel_counts(spark, rows):
    app = rows.where(F.col("bad").isin(0, 1)).dropDuplicates(["loan_id"]).drop("period")
    sc = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1000.0, 0.2, 0.05), (dt.date(2020, 2, 1), 2500.0, 0.1, 0.3), (dt.date(2020, 3, 1), 0.0, 0.1, 0.0)],
        "period date, n double, bad_rate double, noise double",
    )
    out = sampling.scenario_panel(app, sc, 9, ["loan_id"], chunk=300)
    got = {(r.period, r.bad_drawn): r["count"] for r in out.groupBy("period", "bad_drawn").count().collect()}
    assert got == {
        (dt.date(2020, 1, 1), 1): 150, (dt.date(2020, 1, 1), 0): 850,
        (dt.date(2020, 2, 1), 1): 500, (dt.date(2020, 2, 1), 0): 3000,
    }
    assert out.select("draw_id").distinct().count() == 4500
    for p, k, noise in [(dt.date(2020, 1, 1), 1000, 0.05), (dt.date(2020, 2, 1), 3500, 0.3)]:
        flips = out.where((F.col("period") == p) & (F.col("bad") != F.col("bad_drawn"))).count()
        assert abs(flips - k * noise) <= 4 * math.sqrt(k * noise * (1 - noise)) + 1


def test_hot_group_of_copies(spark):
    """A third of the rows are copies of one row; each copy still draws on its own."""
    one = [(0, JAN, "F", 50, 0)] * 3000
    rest = [(i, JAN, "M", i % 150, i % 2) for i in range(1, 6001)]
    df = spark.createDataFrame(one + rest, "loan_id long, period date, sex string, months int, bad int")
    out = sampling.assign_groups(df, {"a": 1.0, "b": 1.0}, 5, ["loan_id", "period"], copies=True)
    assert out.count() == 9000
    hot = {r.group: r["count"] for r in out.where("loan_id = 0").groupBy("group").count().collect()}
    assert abs(hot.get("a", 0) - 1500) <= 4 * (3000 * 0.25) ** 0.5 + 1
    small = sampling.with_copy_number(df, ["loan_id"], chunk=100)
    assert sorted(r["__copy"] for r in small.where("loan_id = 0").collect()) == list(range(1, 3001))
