"""Passages of 50 words and more that are repeated, word for word or nearly, in other texts.

A text is a sequence of five-word shingles. Under a random order of shingles,
the compact window of a position is the widest stretch in which it is the
smallest; all stretches inside it that hold the position share one min-hash.
There are about two windows of passage length or more for each passage length
of text, and two texts with a common passage have a window with the same
smallest shingle under (nearly) every order.

1. Texts emit the smallest shingles of their windows, and texts that share
   some are paired.
2. A shingle that many texts share would multiply the pairs. There the parts
   around it are compared instead, block by block. Texts with the same passage
   are a class: each is paired with the first of them, which stands for all in
   the pairs with other classes.
3. Pairs that meet under several orders are aligned by their equal runs of
   shingles. Neighbouring runs are joined as long as the whole stays similar,
   and what is left on both sides is searched again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm import grams

SHINGLE = 5
MIN_WORDS = 50
SPAN = MIN_WORDS - SHINGLE + 1  # shingles of the shortest passage
SIMILARITY = 0.75
RECALL = 0.999  # of the shortest passages at this similarity; longer or more similar ones are missed more rarely
MEETINGS = 2  # orders under which two texts must share a window to be compared
OTHERS = 3  # common shingles that a passage of this similarity needs for each other one in either text
LEAST = 40  # common shingles of the shortest passage of this similarity
CROWDED = 24  # texts that share a window, above which the parts around it are compared first
FEW_PLACES = 8  # up to which equal stretches are measured one by one, not shingle by shingle
BLOCK = 1024  # parts compared in one task, on average at most
_PLACE = np.uint64((1 << 28) - 1)
_PLACES = np.arange(2 * SPAN - 1, dtype=np.uint64) << np.uint64(32)


def _orders() -> int:
    """The fewest orders with which a passage at the threshold has ``MEETINGS`` with the chance ``RECALL``."""
    n, p = MEETINGS, SIMILARITY
    while sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(MEETINGS)) > 1 - RECALL:
        n += 1
    return n


_SEEDS = grams.mix(np.arange(101, 101 + _orders(), dtype=np.uint64))


def _centres(tokens: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Positions that are the smallest of some stretch of ``SPAN`` tokens, ascending."""
    if len(tokens) < SPAN:
        return np.zeros(0, np.int64)
    low = grams.mix(tokens.astype(np.uint64) ^ seed) & ~_PLACE | np.arange(len(tokens), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < SPAN:
        low = np.minimum(low[: width - SPAN], low[SPAN - width :])
    return np.unique(low & _PLACE).astype(np.int64)


def _short(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(32)).astype(np.uint32)


def _shared_windows(rows: DataFrame) -> DataFrame:
    """A row for each text and smallest shingle of a window, under each order."""

    def work(batches):
        for b in batches:
            keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i, tokens in enumerate(grams.shingles(b.column(1), SHINGLE)):
                short = _short(tokens)
                for seed in _SEEDS if len(tokens) >= SPAN else ():
                    found = np.unique(tokens[_centres(short, seed)])
                    keys.append(grams.mix(found + seed))
                    docs.append(np.full(len(found), i))
            doc = b.column(0).take(pa.array(np.concatenate(docs)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), doc], names=["window", "doc"])

    return rows.mapInArrow(work, "window long, doc long")


def _possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of ``a`` whose shingle begins with the same 16 bits as one of ``b``; no other can be equal to one."""
    begins = np.zeros(1 << 16, bool)
    begins[b >> np.uint32(16)] = True
    return np.flatnonzero(begins[a >> np.uint32(16)])


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where equal stretches start in ``a``, where in ``b``, and how many shingles they have.

    Of several places in ``b``, the one with the longest equal stretch is taken.
    """
    i, order = _possible(a, b), _possible(b, a)
    order = order[np.argsort(b[order], kind="stable")]
    ranked = b[order]
    lo, hi = np.searchsorted(ranked, a[i]), np.searchsorted(ranked, a[i], "right")
    i, lo, hi = (x[hi > lo] for x in (i, lo, hi))
    if (hi - lo).max(initial=0) < 2:
        j = order[lo]
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)])[: len(i)])
        return i[heads], j[heads], np.diff(np.append(heads, len(i)))
    found, k = [], 0
    while k < len(i):
        at = int(i[k])
        found.append((at, *_equal_stretch(a[at:], b, order[lo[k] : hi[k]])))
        k = int(np.searchsorted(i, at + found[-1][2]))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _equal_stretch(a: np.ndarray, b: np.ndarray, places: np.ndarray) -> tuple[int, int]:
    """The place in ``b`` from which it equals the start of ``a`` for longest, and for how many shingles."""
    n = 1
    while len(places) > FEW_PLACES and n < len(a):
        more = places[places < len(b) - n]
        more = more[b[more + n] == a[n]]
        if not len(more):
            places = places[:1]
            break
        places, n = more, n + 1
    best = (0, 0)
    for j in places.tolist():
        differ = a[n : len(b) - j] != b[j + n : j + len(a)]
        first = int(differ.argmax()) if len(differ) else 0
        reach = n + first if len(differ) and differ[first] else min(len(a), len(b) - j)
        if reach > best[1]:
            best = (j, reach)
    return best


def _longest(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> tuple[int, int]:
    """First and last of the neighbouring runs that make the longest similar passage.

    Stretches with c common shingles and g others have a similarity of 0.75 or
    more if c >= 3 g, so a prefix sum of both finds them.
    """
    gaps = np.abs(i[1:] - i[:-1] - n[:-1]) + np.abs(j[1:] - j[:-1] - n[:-1])
    after = np.cumsum(n) - OTHERS * np.concatenate([[0], np.cumsum(gaps)])
    first = np.searchsorted(-np.minimum.accumulate(after - n), -after)
    last = int(np.argmax(i + n - i[first]))
    if i[last] + n[last] - i[first[last]] < SPAN:
        # Shorter than a passage: differing words around the runs fill it up.
        first = np.searchsorted(i, i + n - SPAN)
        last = int(np.argmax(np.cumsum(n) - (np.cumsum(n) - n)[first]))
    return int(first[last]), last


def _filled(start: int, end: int, size: int) -> tuple[int, int]:
    """The stretch, made as long as a passage if it is shorter."""
    start = max(0, min(start - max(0, SPAN - end + start) // 2, size - SPAN))
    return start, max(end, start + SPAN)


def _spans(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """(start in a, start in b, shingles in a, shingles in b, similarity) of all stretches of a that b has somewhere."""
    if min(len(a), len(b)) < SPAN:
        return []
    if len(a) == len(b) and (a == b).all():
        return [(0, 0, len(a), len(b), 1.0)]
    i, j, n = _runs(a, b)
    out, parts = [], [(0, len(n))]
    while parts:
        s, e = parts.pop()
        if n[s:e].sum() < LEAST:
            continue
        first, last = (s + k for k in _longest(i[s:e], j[s:e], n[s:e]))
        p, q = _filled(int(i[first]), int(i[last] + n[last]), len(a))
        inside = slice(first, last + 1)
        r, t = _filled(int(j[inside].min()), int((j + n)[inside].max()), len(b))
        mine, theirs = np.unique(a[p:q]), np.unique(b[r:t])
        both = len(np.intersect1d(mine, theirs, assume_unique=True))
        similarity = both / (len(mine) + len(theirs) - both)
        if similarity >= SIMILARITY:
            out.append((p, r, q - p, t - r, similarity))
        elif first < last:
            # Repeated shingles count once, so the whole can be less similar than its parts.
            cut = first + 1 + int(np.argmax(np.abs(np.diff(i[inside] - j[inside])) + np.diff(i[inside]) - n[first:last]))
            parts += [(s, cut), (cut, e)]
            continue
        parts += [(s, first), (last + 1, e)]
    return sorted(out)


def _surroundings(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each position the shingles that any shortest passage around it can have; 0 beyond the ends."""
    edge = np.zeros(SPAN - 1, np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, tokens, edge]), 2 * SPAN - 1)[at]


def _crowded_places(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """A row for each text with crowded windows: where they are, digests of the parts around them, and its shingles."""
    asked = crowded.groupBy("doc").agg(F.collect_list("window").alias("windows"))

    def work(batches):
        for b in batches:
            found = []
            for wanted, tokens in zip(b.column(2), grams.shingles(b.column(1), SHINGLE), strict=True):
                short, wanted = _short(tokens), wanted.values.to_numpy().view(np.uint64)
                at = [_centres(short, seed) for seed in _SEEDS]
                key = np.concatenate([grams.mix(tokens[k] + seed) for k, seed in zip(at, _SEEDS, strict=True)])
                inside = np.isin(key, wanted)
                at, key = np.concatenate(at)[inside], key[inside]
                digest = grams.mix(_surroundings(short, at) + _PLACES).sum(1, dtype=np.uint64)
                found.append((key.view(np.int64), at, digest.view(np.int64), short.tobytes()))
            kinds = [pa.list_(pa.int64())] * 3 + [pa.binary()]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names=["doc", "window", "at", "copy", "tokens"])

    schema = "doc long, window array<long>, at array<long>, copy array<long>, tokens binary"
    return rows.join(asked, "doc").select("doc", "text", "windows").mapInArrow(work, schema)


def _overlaps(parts: np.ndarray, width: int = 2048) -> np.ndarray:
    """Number of different shingles that each part (row) shares with each other one."""
    known = np.unique(parts[parts > 0])
    both = np.zeros((len(parts), len(parts)), np.float32)
    for k in range(0, len(known), width):
        some = known[k : k + width]
        at = np.minimum(np.searchsorted(some, parts), len(some) - 1)
        row, column = np.nonzero(some[at] == parts)
        held = np.zeros((len(parts), len(some)), np.float32)
        held[row, at[row, column]] = 1
        both += held @ held.T
    return both


def _linked(docs: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Pairs of texts whose parts can share a passage; ``docs`` ascend.

    Parts that have one unbroken stretch in common with the others, and the
    same one, are a class. Its first text stands for it in all other pairs.
    """
    found, at, n = np.unique(parts, return_inverse=True, return_counts=True)
    shared = ((n > 1) & (found > 0))[at].reshape(parts.shape)
    able = shared.sum(1) >= LEAST
    docs, parts, shared = docs[able], np.where(shared, parts, 0)[able], shared[able]
    if len(docs) < 2:
        return np.zeros((0, 2), np.int64)
    unbroken = np.diff(shared.astype(np.int8), axis=1, prepend=0).clip(0).sum(1) == 1
    rows = np.ascontiguousarray(parts).view(f"V{parts.shape[1] * parts.itemsize}").ravel()
    first: dict[bytes, int] = {}
    stands = np.array([first.setdefault(r.tobytes(), k) if whole else k for k, (r, whole) in enumerate(zip(rows, unbroken, strict=True))])
    own = np.flatnonzero(stands == np.arange(len(docs)))
    a, b = np.nonzero(np.triu(_overlaps(parts[own]) >= LEAST, 1))
    met = np.concatenate([np.stack([docs[stands], docs], 1), np.stack([docs[own[a]], docs[own[b]]], 1)])
    return np.unique(met[met[:, 0] < met[:, 1]], axis=0)


def _crowded_pairs(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that link all texts with a common passage around a crowded window."""
    texts = _crowded_places(rows, crowded).checkpoint()
    parts = texts.select("doc", F.explode(F.arrays_zip("window", "at", "copy")).alias("p")).select("doc", "p.*")
    different = parts.groupBy("window", "copy").agg(F.min(F.struct("doc", "at")).alias("first"))
    different = different.select("window", "copy", "first.*").checkpoint()
    copies = parts.select("window", "copy", F.col("doc").alias("b")).join(different.withColumnRenamed("doc", "a"), ["window", "copy"])
    copies = copies.where("a <> b").select("a", "b").distinct()
    sizes = different.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    dealt = different.join(sizes.select("window", F.ceil(F.col("n") / BLOCK).alias("blocks")), "window")
    asked = dealt.groupBy("doc").agg(F.collect_list(F.struct("at", "window", "copy", "blocks")).alias("asked"))

    def cut(batches):
        for b in batches:
            for doc, tokens, wanted in zip(*b.columns, strict=True):
                at, *others = wanted.values.flatten()
                found = _surroundings(np.frombuffer(tokens.as_buffer(), np.uint32), at.to_numpy())
                columns = [pa.repeat(doc, len(at)), pa.array([f.tobytes() for f in found], pa.binary()), *others]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "part", "window", "copy", "blocks"])

    work = (
        texts.select("doc", "tokens")
        .join(asked, "doc")
        .mapInArrow(cut, "doc long, part binary, window long, copy long, blocks long")
        .withColumn("block", F.pmod("copy", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("window", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .agg(F.collect_list(F.struct("doc", "part")).alias("parts"))
    )

    def compare(batches):
        for x in (b.slice(k, 1) for b in batches for k in range(b.num_rows)):
            doc, part = x.column(0).flatten().flatten()
            order = np.argsort(doc.to_numpy(), kind="stable")
            part = np.array([np.frombuffer(part[int(k)].as_buffer(), np.uint32) for k in order])
            met = _linked(doc.to_numpy()[order], part)
            yield pa.RecordBatch.from_arrays([pa.array(met[:, 0]), pa.array(met[:, 1])], names=["a", "b"])

    return copies.union(work.select("parts").mapInArrow(compare, "a long, b long"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each repeated passage of a text and another text that has it.

    Columns: ``key``, start_word and n_words of the passage, other_id,
    other_start_word, and similarity (Jaccard, of five-word shingles, 0.75 or
    more). All pairs of texts that share a passage are listed. Only where more
    than ``CROWDED`` texts do, those that hold the same words are each listed
    with one text that stands for them, and that one with all different ones.
    Texts that are null, or shorter than a passage, and rows without key have
    no rows. Rows with the same key are one text's versions and aren't
    compared with each other.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    same = Window.partitionBy("window")
    windows = _shared_windows(rows).withColumns({"lo": F.min("doc").over(same), "hi": F.max("doc").over(same)})
    shared = windows.where("lo < hi").select("window", "doc").distinct()
    shared = shared.withColumn("holders", F.count("*").over(same)).checkpoint()
    few = shared.where(F.col("holders") <= CROWDED)
    met = few.select("window", F.col("doc").alias("a")).join(few.select("window", F.col("doc").alias("b")), "window")
    met = met.where("a < b").groupBy("a", "b").count().where(F.col("count") >= MEETINGS).select("a", "b")
    pairs = met.union(_crowded_pairs(rows, shared.where(F.col("holders") > CROWDED))).distinct().checkpoint()

    def pack(batches):
        for x in batches:
            tokens = [_short(t).tobytes() for t in grams.shingles(x.column(1), SHINGLE)]
            yield pa.RecordBatch.from_arrays([x.column(0), pa.array(tokens, pa.binary())], names=["doc", "tokens"])

    def compare(batches):
        for batch in batches:
            out = []
            for a, b, s, t in zip(*batch.columns, strict=True):
                a, b = a.as_py(), b.as_py()
                s, t = (np.frombuffer(v.as_buffer(), np.uint32) for v in (s, t))
                # Both ways, as either text can hold a passage several times.
                for doc, other, x, y in ((a, b, s, t), (b, a, t, s)):
                    for i, j, n, _, similarity in _spans(x, y):
                        out.append((doc, i, n + SHINGLE - 1, other, j, similarity))
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names=names
            )

    names = ["doc", "start_word", "n_words", "other_id", "other_start_word", "similarity"]
    asked = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    packed = rows.join(asked, "doc", "left_semi").mapInArrow(pack, "doc long, tokens binary")
    # The first text of a pair is copied for each of its pairs, so that is the shorter one.
    sizes = rows.groupBy("doc").agg(F.max(F.length("text")).alias("n"))
    ends = pairs.join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
    ends = ends.selectExpr("if(n > m, b, a) AS a", "if(n > m, a, b) AS b")
    both = ends.join(packed.toDF("a", "s"), "a").join(packed.toDF("b", "t"), "b").select("a", "b", "s", "t")
    schema = "doc long, start_word long, n_words long, other_id long, other_start_word long, similarity double"
    return both.mapInArrow(compare, schema).distinct().withColumnRenamed("doc", key)
