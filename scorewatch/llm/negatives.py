"""Hard negatives by exact integer scores from table lookups (the method of Four Russians).

Components become whole numbers and every candidate is stored as bit planes:
one byte holds one bit of eight neighbouring components. For an anchor, the
sums of all subsets of eight components are put into a table of 256 entries.
A candidate's byte then finds its partial sum with one lookup, and shifting
and adding the planes gives the full inner product, without a multiplication.

Anchors and candidates meet in blocks of bounded size. Positives need only
rows of the anchor's label; negatives are looked for with the positives'
scores known, so each block returns a few rows for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 256.0  # a component x counts as floor(SCALE * x)
LARGEST = 2.0**62  # a row with a larger component takes no part, as its scores fit no long
KEEP = 5  # positives of an anchor, and negatives of each positive
SHARE = 80  # a negative scores at least this percentage of its positive

ANCHORS, CANDIDATES = 2048, 16384  # rows of a block, on average at most
LANES = 32  # anchors that are scored together

_PACKED = "vec long, label string, anchor boolean, width int, planes binary"


def pack(values: np.ndarray) -> np.ndarray:
    """Bit planes (plane, group of eight components, row) of whole numbers (row, component), the sign plane last."""
    rows, width = values.shape
    size = int(np.max(np.where(values < 0, ~values, values), initial=0)).bit_length() + 1
    padded = np.zeros((rows, -(-width // 8) * 8), np.int64)
    padded[:, :width] = values
    return np.stack([np.packbits(padded >> p & 1, axis=1, bitorder="little").T for p in range(size)])


def unpack(planes: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(planes, axis=1, bitorder="little", count=None).reshape(len(planes), -1, 8, planes.shape[2])
    weights = 1 << np.arange(len(planes), dtype=np.int64)
    weights[-1] = -weights[-1]
    return np.einsum("p,pgjr->rgj", weights, bits).reshape(planes.shape[2], -1)[:, :width]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components the sums of all its subsets, as (group, subset, anchor)."""
    rows, width = anchors.shape
    padded = np.zeros((rows, -(-width // 8) * 8), np.int64)
    padded[:, :width] = anchors
    parts = padded.T.reshape(-1, 8, rows)
    sums = np.zeros((len(parts), 256, rows), np.int64)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + parts[:, j, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor), exact as long as they fit a long."""
    sums = subset_sums(anchors)
    total = np.zeros((planes.shape[2], len(anchors)), np.int64)
    found = np.empty_like(total)
    for p in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, byte in zip(sums, planes[p], strict=True):
            np.take(table, byte, axis=0, out=found, mode="clip")
            total += found
        if p == len(planes) - 1:  # the sign plane counts negatively
            np.negative(total, out=total)
    return total


def _packed_rows(rows: DataFrame) -> DataFrame:
    """Usable rows with their bit planes."""

    def work(batches):
        for b in batches:
            keep, widths, packed = [], [], []
            for i, v in enumerate(b.column(3)):
                x = np.asarray(v.values.to_numpy(False), np.float64) if v.is_valid else np.array([np.nan])
                x = np.floor(SCALE * x)
                if np.all(np.abs(x) < LARGEST):
                    keep.append(i)
                    widths.append(len(x))
                    packed.append(pack(x.astype(np.int64)[None]).tobytes())
            kept = b.select([0, 1, 2]).take(pa.array(keep, pa.int64()))
            columns = [*kept.columns, pa.array(widths, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec", "label", "anchor", "width", "planes"])

    return rows.mapInArrow(work, _PACKED)


def _stacked(planes: pa.ChunkedArray, width: int) -> np.ndarray:
    """The planes of many rows side by side; a row with fewer planes repeats its sign plane."""
    groups = -(-width // 8)
    each = [np.frombuffer(p.as_buffer(), np.uint8).reshape(-1, groups) for p in planes]
    most = max(map(len, each))
    return np.stack([np.concatenate([p, *[p[-1:]] * (most - len(p))]) for p in each], axis=2)


def _first(score: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places ``at`` (ascending) in order of falling score."""
    return at[np.argsort(~score[at], kind="stable")]


def _best(score: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places of the ``KEEP`` highest scores among ``others``, earlier places first among equals."""
    if len(others) > KEEP:
        least = np.partition(score[others], len(others) - KEEP)[len(others) - KEEP]
        others = others[score[others] >= least]
    return _first(score, others)[:KEEP]


def _block(t: pa.Table):
    """Of one block: the sorted candidates and, for a few anchors at a time, their rows and scores."""
    t = t.sort_by("vec")
    asks = t.column("asks").to_numpy()
    anchors, rows = t.filter(pa.array(asks)), t.filter(pa.array(~asks))
    if len(anchors) == 0 or len(rows) == 0:
        return
    width = t.column("width")[0].as_py()
    if width == 0:
        planes, values = np.zeros((1, 0, len(rows)), np.uint8), np.zeros((len(anchors), 0), np.int64)
    else:
        planes, values = _stacked(rows.column("planes"), width), unpack(_stacked(anchors.column("planes"), width), width)
    for start in range(0, len(anchors), LANES):
        found = scores(values[start : start + LANES], planes)
        for k in range(found.shape[1]):
            yield rows, anchors.slice(start + k, 1), np.ascontiguousarray(found[:, k])


def _positives(t: pa.Table) -> pa.Table:
    """The best rows of the block for each anchor, itself left out."""
    out = [(np.zeros(0, np.int64),) * 3]
    vec = None
    for rows, anchor, score in _block(t):
        vec = rows.column("vec").to_numpy() if vec is None else vec
        me = anchor.column("vec")[0].as_py()
        best = _best(score, np.flatnonzero(vec != me))
        out.append((np.full(len(best), me), vec[best], score[best]))
    a, b, c = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"anchor_id": a, "positive_id": b, "positive_score": c})


def _negatives(t: pa.Table) -> pa.Table:
    """For each anchor and positive the best rows of other labels that score a little less than the positive."""
    out = [(np.zeros(0, np.int64),) * 5]
    vec = label = None
    for rows, anchor, score in _block(t):
        if vec is None:
            vec, label = rows.column("vec").to_numpy(), rows.column("label").to_numpy()
        me = anchor.column("vec")[0].as_py()
        wanted = [(p["positive_id"], p["positive_score"]) for p in anchor.column("positives")[0].as_py()]
        wanted = [(i, s, -(-SHARE * s // 100)) for i, s in wanted if s >= 0]  # below 0 no score lies in the range
        if not wanted:
            continue
        low, high = min(w[2] for w in wanted), max(w[1] for w in wanted)
        near = np.flatnonzero((score >= low) & (score <= high))
        near = _first(score, near[label[near] != anchor.column("label")[0].as_py()])
        falling = ~score[near]
        for positive, top, least in wanted:
            begin, end = np.searchsorted(falling, ~np.int64(top)), np.searchsorted(falling, ~np.int64(least), "right")
            some = near[begin : min(end, begin + KEEP)]
            n = len(some)
            out.append((np.full(n, me), np.full(n, positive), np.full(n, top), vec[some], score[some]))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table(dict(zip(names, (np.concatenate(x) for x in zip(*out, strict=True)), strict=True)))


def _meet(candidates: DataFrame, anchors: DataFrame, by: list[str]) -> DataFrame:
    """Every anchor with every candidate of equal ``by``, in blocks; both carry ``parts`` and ``anchor_parts``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("vec"), F.col(n)).cast("int")
    asked = anchors.select("*", F.lit(True).alias("asks"), part("anchor_parts").alias("a"), every("parts").alias("c"))
    met = candidates.select("*", F.lit(False).alias("asks"), every("anchor_parts").alias("a"), part("parts").alias("c"))
    return asked.unionByName(met, allowMissingColumns=True).groupBy(*by, "a", "c")


def _parts(rows: DataFrame, by: list[str]) -> DataFrame:
    blocks = lambda n, size: F.ceil(n / size).cast("int")
    return rows.groupBy(*by).agg(
        blocks(F.count("*"), CANDIDATES).alias("parts"), blocks(F.count_if("anchor"), ANCHORS).alias("anchor_parts")
    )


def _top(found: DataFrame, by: list[str], score: str, key: str) -> DataFrame:
    """The first ``KEEP`` rows of each group with their rank; Spark cuts each partition's part before the shuffle."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), F.asc(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= KEEP)


def hard_negatives(
    vectors: DataFrame,
    anchors: str | Column,
    key: str = "vec_id",
    label: str = "label",
    embedding: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors`` is a condition that marks the anchors among the rows. A score
    is the inner product of two rows' components, each rounded down to a 256th
    and counted in 256ths. An anchor's positives are its five highest-scoring
    other rows of the same label; each positive gets the five highest-scoring
    rows of other labels whose score is 80 to 100 percent of its own. Among
    equal scores the smaller key comes first.

    A row without key, label or vector, or with a component that is null, not
    finite or 2**54 or more in size, takes no part. Of several rows with one
    key one takes part, the smallest. Vectors of different length never meet.
    An empty table, or one without anchors, gives an empty result; other
    columns are left out, whatever their names.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("vec"),
        F.col(label).cast("string").alias("label"),
        F.coalesce(F.expr(anchors) if isinstance(anchors, str) else anchors, F.lit(False)).alias("anchor"),
        F.col(embedding).cast("array<double>").alias("embedding"),
    ).where(F.col("vec").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    packed = _packed_rows(rows).groupBy("vec").agg(F.min(F.struct("label", "width", "planes", "anchor")).alias("r"))
    packed = packed.select("vec", "r.*").checkpoint()

    same = packed.join(_parts(packed, ["label", "width"]).where("anchor_parts > 0"), ["label", "width"])
    met = _meet(same, same.where("anchor"), ["label", "width"])
    found = met.applyInArrow(_positives, "anchor_id long, positive_id long, positive_score long")
    positives = _top(found, ["anchor_id"], "positive_score", "positive_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )

    all_rows = packed.join(_parts(packed, ["width"]).where("anchor_parts > 0"), "width")
    asking = all_rows.where("anchor").join(positives, F.col("vec") == F.col("anchor_id")).drop("anchor_id")
    found = _meet(all_rows, asking, ["width"]).applyInArrow(
        _negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
