"""Keyed random sampling: exact samples, resampling, shuffling, label noise.

Randomness comes from :func:`keyed_uniform`, a hash of (seed, purpose, row
keys), so every result depends only on the seed and the data, never on the
partitioning or the order of rows. Rows that are exact copies are told apart
by a copy number within their key (a window over the key, one shuffle), so
each stored copy draws independently.

Dense row numbers (for exact resampling and for shuffle ranks) are computed
without a single-task window: rows are split into buckets, numbered within
their bucket, and shifted by the bucket's offset, taken from a broadcast table
of bucket sizes (one row per bucket, so its size is set by the bucket count).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch.functions.expressions import keyed_uniform, row_hash


class SampleError(ValueError):
    """The data cannot supply the requested sample."""


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 4 * parts)


def with_copy_number(
    df: DataFrame, key: Sequence[str] = (), name: str = "__copy", chunk: int = 10_000
) -> DataFrame:
    """Number the copies of each stored row 1, 2, ... and add a row hash.

    Exact copies are first collapsed with a partially aggregated group-by (a
    row stored a billion times costs one row per map task in the shuffle),
    then expanded again with their copy number; a row with more than
    ``chunk`` copies is expanded chunk by chunk across tasks. ``__row``, a
    hash of the whole row, tells apart different rows that share ``key``.
    The numbering is the same on every run.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k")).withColumn(
        "__row", row_hash(df.columns)
    )
    few = counted.where(F.col("__k") <= chunk).select(
        *cols, "__row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__k"))).alias(name)
    )
    many = (
        counted.where(F.col("__k") > chunk)
        .select(
            *cols,
            "__row",
            "__k",
            F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("__k") / F.lit(chunk)).cast("long") - 1)).alias("__c"),
        )
        .repartition("__row", "__c")
        .select(
            *cols,
            "__row",
            F.explode(
                F.sequence(F.col("__c") * F.lit(chunk) + 1, F.least((F.col("__c") + 1) * F.lit(chunk), F.col("__k")))
            ).alias(name),
        )
    )
    return few.unionByName(many)


def dense_index(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "__idx",
) -> DataFrame:
    """0-based row number within ``by`` groups in ``order``, computed per bucket.

    ``bucket`` must be a non-negative integer column that is non-decreasing
    in ``order`` (for example ``floor(u * B)`` when ordering by ``u``) or any
    hash when the order only needs to be deterministic.
    """
    b = df.withColumn("__bucket", bucket)
    counts = b.groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    wo = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("__bucket")
    offsets = counts.select(
        *by,
        "__bucket",
        (F.sum("__cnt").over(wo.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__cnt")).alias(
            "__offset"
        ),
    )
    joined = b.join(F.broadcast(offsets), [*by, "__bucket"])
    w = Window.partitionBy(*by, "__bucket").orderBy(*order)
    return joined.withColumn(
        name, (F.row_number().over(w) - 1 + F.col("__offset")).cast("long")
    ).drop("__bucket", "__offset")


def development_sample(
    df: DataFrame,
    condition: Column,
    n: int,
    seed: int,
    key: Sequence[str],
    copies: bool = True,
    small: int = 1_000_000,
) -> DataFrame:
    """Exactly n rows satisfying ``condition``, without replacement.

    Every stored row is a candidate (copies too, when ``copies`` is true);
    every n-subset is equally likely: the n candidates with the smallest
    keyed uniform are taken. Fails when fewer than n rows qualify.
    """
    cand = df.where(condition)
    have = cand.count()
    if have < n:
        raise SampleError(f"the segment has {have} rows, fewer than the {n} requested")
    if copies:
        cand = with_copy_number(cand, key)
        keys = [*key, "__row", "__copy"]
    else:
        keys = list(key)
    cand = cand.withColumn("__u", keyed_uniform(seed, "development", *keys))
    if n <= small:
        # The n smallest uniforms lie below a threshold that keeps about
        # n + 6 sqrt(n) rows; filtering first means the final top-n merge
        # sees about n rows however many partitions the segment has. They are
        # stored, so that counting them does not number the segment's copies again.
        t = min(1.0, (n + 6 * n**0.5 + 50) / max(have, 1))
        below = cand
        if t < 1.0:
            below = cand.where(F.col("__u") <= F.lit(t)).checkpoint()
            if below.count() < n:
                below = cand
        picked = below.orderBy("__u", *keys).limit(int(n))
    else:
        nb = _buckets(df, None)
        ranked = dense_index(
            cand, [], [F.col("__u"), *[F.col(k) for k in keys]],
            F.floor(F.col("__u") * F.lit(nb)).cast("long"),
        )
        picked = ranked.where(F.col("__idx") < F.lit(int(n)))
    return picked.select(*df.columns)


def shuffle_rows(df: DataFrame, seed: int, key: Sequence[str], buckets: int | None = None) -> DataFrame:
    """shuffle_rank (1..N, all distinct) in uniformly random order, plus the row.

    Every copy of a repeated row has a place of its own.
    """
    nb = _buckets(df, buckets)
    keys = [*key, "__row", "__copy"]
    u = with_copy_number(df, key).withColumn("__u", keyed_uniform(seed, "shuffle", *keys))
    ranked = dense_index(
        u, [], [F.col("__u"), *[F.col(k) for k in keys]],
        F.floor(F.col("__u") * F.lit(nb)).cast("long"),
    )
    return ranked.select(
        (F.col("__idx") + 1).alias("shuffle_rank"), *[F.col(f"`{c}`") for c in df.columns]
    )


def flip_labels(
    df: DataFrame, rate: float, seed: int, key: Sequence[str], target: str = "bad"
) -> DataFrame:
    """Flip each 0/1 label with probability ``rate``; other values stay."""
    u = keyed_uniform(seed, "flip", *key)
    y = F.col(target)
    flipped = F.when(y.isin(0, 1) & (u < F.lit(float(rate))), F.lit(1) - y).otherwise(y)
    return df.select(
        *[flipped.cast(df.schema[target].dataType).alias(target) if c == target else F.col(c) for c in df.columns]
    )


def assign_groups(
    df: DataFrame,
    weights: Mapping[str, float],
    seed: int,
    key: Sequence[str],
    copies: bool = True,
    name: str = "group",
) -> DataFrame:
    """Add ``name``: group g with probability w_g / sum(w), independently per row."""
    labels = list(weights)
    w = [float(weights[g]) for g in labels]
    if not w or any(x <= 0 for x in w):
        raise ValueError("group weights must be positive")
    total = sum(w)
    base = with_copy_number(df, key) if copies else df
    keys = [*key, "__row", "__copy"] if copies else list(key)
    u = keyed_uniform(seed, "group", *keys)
    e = None
    acc = 0.0
    for g, x in zip(labels[:-1], w[:-1]):
        acc += x / total
        e = F.when(u < F.lit(acc), F.lit(g)) if e is None else e.when(u < F.lit(acc), F.lit(g))
    last = F.lit(labels[-1])
    e = last if e is None else e.otherwise(last)
    return base.withColumn(name, e).select(*df.columns, name)


# --------------------------------------------------------------------------
# Resampling with replacement to a target bad rate
# --------------------------------------------------------------------------


def class_sizes(n: float, bad_rate: float, noise: float) -> tuple[int, int]:
    """Bad and good draws: round(n|br - noise|), round(n|1 - br + noise|), half to even."""
    return round(n * abs(bad_rate - noise)), round(n * abs(1 - bad_rate + noise))


def _indexed_classes(app: DataFrame, key: Sequence[str], target: str):
    ok = app.where(F.col(target).isin(0, 1))
    nb = _buckets(app, None)
    indexed = dense_index(
        ok, [target], [F.col(k) for k in key],
        F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(nb)),
    )
    sizes = {r[target]: r["n"] for r in ok.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    return indexed, int(sizes.get(1, 0)), int(sizes.get(0, 0))


def _pick(draws: DataFrame, indexed: DataFrame, target: str, n_bad: int, n_good: int) -> DataFrame:
    size = F.when(F.col("__class") == 1, F.lit(n_bad)).otherwise(F.lit(n_good))
    d = draws.withColumn("__pick", F.floor(F.col("__u") * size).cast("long"))
    rows = indexed.withColumnRenamed(target, "__class").withColumnRenamed("__idx", "__pick")
    return d.join(rows, ["__class", "__pick"])


def resample_to_rate(
    app: DataFrame,
    n: float,
    bad_rate: float,
    noise: float,
    seed: int,
    key: Sequence[str] = ("applicant_id",),
    target: str = "bad",
) -> DataFrame:
    """draw_id plus the drawn rows: exact class counts, drawn with replacement."""
    k_bad, k_good = class_sizes(n, bad_rate, noise)
    indexed, c_bad, c_good = _indexed_classes(app, key, target)
    if (k_bad > 0 and c_bad == 0) or (k_good > 0 and c_good == 0):
        raise SampleError("a class with no rows was asked for draws")
    spark = app.sparkSession
    draws = spark.range(k_bad + k_good).select(
        F.col("id").alias("draw_id"),
        F.when(F.col("id") < F.lit(k_bad), F.lit(1)).otherwise(F.lit(0)).alias("__class"),
        keyed_uniform(seed, "draw", F.col("id")).alias("__u"),
    )
    picked = _pick(draws, indexed, target, c_bad, c_good)
    return picked.select(
        "draw_id", *[F.col("__class").cast(app.schema[target].dataType).alias(c) if c == target else F.col(c) for c in app.columns]
    )


def scenario_panel(
    app: DataFrame,
    scenarios: DataFrame,
    seed: int,
    key: Sequence[str] = ("applicant_id",),
    target: str = "bad",
    chunk: int = 10_000,
) -> DataFrame:
    """For every scenario row, a resampled and label-noised sample, stacked.

    Output: period, draw_id, the applicant's columns except ``target``,
    bad_drawn and bad. All draws of all months are generated in parallel
    (each scenario row explodes into chunks of at most ``chunk`` draws) and
    matched to applicants with one equi-join.
    """
    spark = app.sparkSession
    indexed, c_bad, c_good = _indexed_classes(app, key, target)
    ordered = Window.orderBy("period", "n", "bad_rate", "noise")
    numbered = scenarios.withColumn("__scenario", F.row_number().over(ordered))
    sc = numbered.select(
        "__scenario",
        "period",
        "noise",
        F.rint(F.col("n") * F.abs(F.col("bad_rate") - F.col("noise"))).cast("long").alias("__k_bad"),
        F.rint(F.col("n") * F.abs(F.lit(1.0) - F.col("bad_rate") + F.col("noise"))).cast("long").alias("__k_good"),
    ).withColumn("__k", F.col("__k_bad") + F.col("__k_good"))
    sc = sc.withColumn(
        "__first_id",
        F.coalesce(
            F.sum("__k").over(Window.orderBy("__scenario").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    need = sc.agg(
        F.sum(F.when(F.col("__k_bad") > 0, 1).otherwise(0)).alias("b"),
        F.sum(F.when(F.col("__k_good") > 0, 1).otherwise(0)).alias("g"),
    ).first()
    if (need["b"] and c_bad == 0) or (need["g"] and c_good == 0):
        raise SampleError("a class with no rows was asked for draws")
    chunks = sc.select(
        "*",
        F.explode(
            F.when(
                F.col("__k") > 0,
                F.sequence(F.lit(0).cast("long"), F.ceil(F.col("__k") / F.lit(chunk)).cast("long") - 1),
            ).otherwise(F.array().cast("array<bigint>"))
        ).alias("__chunk"),
    ).repartition("__scenario", "__chunk")
    draws = chunks.select(
        "__scenario",
        "period",
        "noise",
        "__k_bad",
        "__first_id",
        F.explode(
            F.sequence(
                F.col("__chunk") * F.lit(chunk),
                F.least((F.col("__chunk") + 1) * F.lit(chunk), F.col("__k")) - 1,
            )
        ).alias("__i"),
    ).select(
        "period",
        "noise",
        (F.col("__first_id") + F.col("__i")).alias("draw_id"),
        F.when(F.col("__i") < F.col("__k_bad"), F.lit(1)).otherwise(F.lit(0)).alias("__class"),
        keyed_uniform(seed, "draw", "__scenario", "__i").alias("__u"),
        keyed_uniform(seed, "flip", "__scenario", "__i").alias("__flip"),
    )
    picked = _pick(draws, indexed, target, c_bad, c_good)
    bad = F.when(F.col("__flip") < F.col("noise"), F.lit(1) - F.col("__class")).otherwise(F.col("__class"))
    return picked.select(
        "period",
        "draw_id",
        *[c for c in app.columns if c != target],
        F.col("__class").cast("int").alias("bad_drawn"),
        bad.cast("int").alias("bad"),
    )
