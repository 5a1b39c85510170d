"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors are projected onto many random directions. On each, the projections
are sorted and a window is centred at every query; two near vectors fall into
each other's window on most directions. Pairs with enough collisions are
checked with their exact cosine. The count that is asked for follows from the
recall wanted at the threshold.

The first direction also cuts each label's vectors into cells, so that only
neighbouring cells meet, and cells into blocks of bounded size. A task
compares two blocks and returns counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.components import components

COSINE = 0.93
DIRECTIONS = 32
RECALL = 0.99999
BLOCK = 4096  # vectors of a block, on average at most
_REACH = math.sqrt(2 - 2 * COSINE)  # distance of unit vectors at the threshold
WINDOW = 1.5 * _REACH
CELL = 5 * _REACH  # the first direction misses a pair at the threshold with a chance of under 0.000001


def _needed() -> int:
    """The largest count that a pair at the threshold reaches with the chance ``RECALL``."""
    p, chance = math.erf(WINDOW / _REACH / math.sqrt(2)), 0.0
    for k in range(DIRECTIONS, 0, -1):
        chance += math.comb(DIRECTIONS, k) * p**k * (1 - p) ** (DIRECTIONS - k)
        if chance >= RECALL:
            return k
    return 0


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, DIRECTIONS))


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """Usable vectors as unit vectors, with the cell of their first projection."""

    def work(batches):
        for b in batches:
            keep, units, cells = [], [], []
            for i, v in enumerate(b.column(2)):
                x = np.array(v.values.to_numpy(False), np.float64) if v.is_valid else np.zeros(0)
                top = np.max(np.abs(x), initial=0.0)
                if top > 0 and np.isfinite(top):
                    x = x / top
                    x /= math.sqrt(float(x @ x))
                    keep.append(i)
                    units.append(x.tobytes())
                    cells.append(math.floor(float(x @ _directions(len(x))[:, 0]) / CELL))
            kept = b.select([0, 1]).take(pa.array(keep, pa.int64()))
            columns = [*kept.columns, pa.array(units, pa.binary()), pa.array(cells, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec", "label", "unit", "cell"])

    return rows.mapInArrow(work, "vec long, label string, unit binary, cell int")


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` vertices reaches by the links."""
    least = np.arange(size)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _compare(t: pa.Table) -> pa.Table:
    """Links between two blocks: (vec, null, number of linked vectors) and edges (vec, other, 0) of a forest."""
    t = t.sort_by("vec")
    vec, weight, side = (t.column(c).to_numpy() for c in ("vec", "weight", "side"))
    same = t.column("c")[0] == t.column("d")[0] and t.column("i")[0] == t.column("j")[0]
    sizes = np.array([len(u.as_buffer()) for u in t.column("unit")])
    left, right, total = [], [], np.zeros(len(vec), np.int64)
    for size in np.unique(sizes):  # vectors of different length have no cosine
        at = np.flatnonzero(sizes == size)
        x = np.array([np.frombuffer(t.column("unit")[int(i)].as_buffer()) for i in at])
        p = x @ _directions(x.shape[1])
        ask, have = np.flatnonzero(side[at] == 0), np.flatnonzero(side[at] == (0 if same else 1))
        order = np.argsort(p[have], axis=0, kind="stable")
        for start in range(0, len(ask) if len(have) else 0, 512):
            q = ask[start : start + 512]
            met = np.zeros((len(q), len(have)), np.uint8)
            for k in range(DIRECTIONS):
                line = p[have[order[:, k]], k]
                lo, hi = np.searchsorted(line, p[q, k] - WINDOW), np.searchsorted(line, p[q, k] + WINDOW, "right")
                for row, i, j in zip(met, lo.tolist(), hi.tolist(), strict=True):
                    row[order[i:j, k]] += 1
            i, j = np.nonzero(met >= _needed())
            i, j = q[i], have[j]
            i, j = (i[i < j], j[i < j]) if same else (i, j)
            for s in range(0, len(i), 1 << 16):
                a, b = i[s : s + (1 << 16)], j[s : s + (1 << 16)]
                linked = np.einsum("ij,ij->i", x[a], x[b]) >= COSINE
                a, b = at[a[linked]], at[b[linked]]
                np.add.at(total, a, weight[b])
                np.add.at(total, b, weight[a])
                left.append(a)
                right.append(b)
    none = np.zeros(0, np.int64)
    least = _forest(np.concatenate([none, *left]), np.concatenate([none, *right]), len(vec))
    some, moved = np.flatnonzero(total), np.flatnonzero(least != np.arange(len(vec)))
    return pa.table(
        {
            "a": np.concatenate([vec[some], vec[moved]]),
            "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(vec[least[moved]])]),
            "n": np.concatenate([total[some], np.zeros(len(moved), np.int64)]),
        }
    )


def _block_pairs(vectors: DataFrame) -> DataFrame:
    """Every vector once for each pair of blocks that it takes part in."""
    cells = vectors.groupBy("label", "cell").count()
    parts = cells.groupBy("label").agg(F.ceil(F.max("count") / BLOCK).cast("int").alias("parts"))
    v = vectors.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("vec"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)

    def meet(partners, shift: int, side: int):
        mine, other = (F.col("cell"), F.col("part")), lambda j: (F.col("cell") + shift, j)
        fields = lambda x, y: F.struct(
            x[0].alias("c"), x[1].alias("i"), y[0].alias("d"), y[1].alias("j"), F.lit(side).alias("side")
        )
        return F.transform(partners, lambda j: fields(mine, other(j)) if side == 0 else fields(other(j), mine))

    pairs = F.concat(
        meet(F.filter(every, lambda j: j >= F.col("part")), 0, 0),
        meet(F.filter(every, lambda j: j < F.col("part")), 0, 1),
        meet(every, 1, 0),
        meet(every, -1, 1),
    )
    return v.select("vec", "label", "unit", "weight", F.explode(pairs).alias("p")).select(
        "vec", "label", "unit", "weight", "p.*"
    )


def near_duplicates(
    vectors: DataFrame, key: str = "vec_id", label: str = "label", embedding: str = "embedding"
) -> DataFrame:
    """``key``, n_links, component_id and kept for every row.

    Two vectors with the same label are linked if their cosine is 0.93 or
    more. n_links counts the other vectors linked directly, component_id is
    the smallest key that links reach (the row's own included), kept marks the
    rows whose key it is. A vector without label, or that is null, zero or
    holds a null or a value that isn't finite, has no links. Equal vectors are
    compared once and counted fully. Other columns are left out.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("vec"),
        F.col(label).cast("string").alias("label"),
        F.col(embedding).cast("array<double>").alias("embedding"),
    )
    usable = rows.where(
        F.col("vec").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
    )
    units = _unit_vectors(usable).withColumn("copy", F.sha2("unit", 256))
    classes = units.groupBy("label", "copy").agg(
        F.min("vec").alias("first"), F.count("*").alias("weight"), F.first("unit").alias("unit"), F.first("cell").alias("cell")
    )
    classes = classes.checkpoint()
    pairs = _block_pairs(classes.withColumnRenamed("first", "vec"))
    found = pairs.groupBy("label", "c", "i", "d", "j").applyInArrow(_compare, "a long, b long, n long").checkpoint()
    copies = units.select("vec", "label", "copy").join(classes.select("label", "copy", "first", "weight"), ["label", "copy"])
    copies = copies.select("vec", "first", "weight").checkpoint()
    links = found.where("b is not null").select("a", "b").union(copies.where("vec <> first").select("vec", "first"))
    near = found.where("b is null").groupBy("a").agg(F.sum("n").alias("near")).withColumnRenamed("a", "first")
    counts = copies.join(near, "first", "left").select(
        "vec", (F.col("weight") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")
    )
    counts = counts.groupBy("vec").agg(F.max("n_links").alias("n_links"))
    out = rows.select("vec").join(counts, "vec", "left").join(components(links).withColumnRenamed("id", "vec"), "vec", "left")
    component = F.coalesce("component", "vec")
    return out.select(
        F.col("vec").cast(vectors.schema[key].dataType).alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec") == component).alias("kept"),
    )
