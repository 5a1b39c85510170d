"""Removal of long repeated strings with the common-prefix intervals of suffix arrays.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else. Every
such window holds an anchor, its 64-byte string with the smallest hash, and
equal windows hold equal anchors at equal places. Neighbouring windows with
one anchor form a piece of text. Pieces are compared in two steps:

- A piece found twice is repeated as a whole. Counting digests settles that,
  and only one text of each distinct piece is looked at further.
- Distinct pieces with equal anchors come together in buckets of bounded size.
  There an enhanced suffix array is scanned with a stack for intervals of
  suffixes with a common prefix. An interval whose suffixes follow different
  bytes is a maximal repeat, and lists all its occurrences.

Pieces that crowd one anchor are cut into halves with fewer windows, which
have more text in common, until each group is small or a single window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.grams import mix, runs, text_bytes
from scorewatch.llm.stored import stored

LENGTH = 400  # bytes of a window; a multiple of 8
ANCHOR = 64  # bytes of an anchor; a power of 2
WINDOWS = LENGTH - ANCHOR + 1  # places an anchor can have in a window
CROWD = 2048  # distinct pieces that are compared together, at most
BUCKET_BYTES = 1 << 21  # text of a bucket, on average

_U = np.uint64
_PLACE = _U((1 << 28) - 1)  # bits of a place within a run of texts

_PIECES = "k1 long, k2 long, at int, windows int, before int, anchor long, d1 long, d2 long, times int"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place on; too short ones at the end are of no use."""
    h = mix(data.astype(np.uint64) + _U(1))
    step = 1
    while step < ANCHOR:
        joined = h * _U(0x9E3779B97F4A7C15)
        joined[:-step] += h[step:]
        h = mix(joined)
        step *= 2
    return h


def _least(h: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each place on."""
    step = 1
    while 2 * step <= size:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    rest = size - step
    return np.minimum(h[: len(h) - rest], h[rest:]) if rest else h


def pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts laid end to end: first window, number of windows, place of the anchor, its hash.

    Of equal anchors in a window the first counts. ``at`` holds where each
    text starts, and the end.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    h = _anchor_hashes(data)
    ranked = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
    anchor = (_least(ranked[: len(h) - ANCHOR + 1], WINDOWS) & _PLACE).astype(np.int64)
    usable = np.zeros(len(anchor) + 1, np.int64)
    some = np.diff(at) >= LENGTH
    usable[at[:-1][some]] += 1
    usable[at[1:][some] - LENGTH + 1] -= 1
    usable = np.cumsum(usable)[:-1] > 0
    new = usable.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~usable[:-1]
    new[at[:-1][some]] = True
    first = np.flatnonzero(new)
    last = usable.copy()
    last[:-1] &= ~usable[1:] | new[1:]
    place = anchor[first]
    return first, np.flatnonzero(last) - first + 1, place, h[place].view(np.int64)


def _merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching intervals as one."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(begin), bool)
    new[1:] = begin[1:] > reach[:-1]
    last = np.append(new[1:], True)[: len(new)]
    return begin[new], reach[last]


def _piece_rows(batches):
    """Every distinct piece of each text; windows that a text repeats itself come as rows without an anchor."""
    for b in batches:
        for start, texts in runs(b.column(2)):
            data, at = text_bytes(texts)
            whole = memoryview(data)
            first, windows, place, anchor = pieces(data, at)
            digests = [
                hashlib.blake2b(whole[i:j], digest_size=16).digest()
                for i, j in zip(first.tolist(), (first + windows + LENGTH - 1).tolist(), strict=True)
            ]
            digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owner = np.searchsorted(at, first, "right") - 1
            _, one, same, times = np.unique(
                np.column_stack([owner, digest]), axis=0, return_index=True, return_inverse=True, return_counts=True
            )
            again = np.flatnonzero(times[same.reshape(-1)] > 1)
            # Keep the texts apart while their windows are merged.
            known, reach = _merged(first[again] + owner[again], (first + windows + owner)[again])
            whose = np.searchsorted(at + np.arange(len(at)), known, "right") - 1
            n = len(known)
            owners = np.concatenate([owner[one], whose])
            begins = np.concatenate([first[one], known - whose]) - at[owners]
            none = lambda values: pa.concat_arrays([pa.array(values), pa.nulls(n, pa.int64())])
            keys = [b.column(k).take(pa.array(owners + start)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    *keys,
                    pa.array(begins, pa.int32()),
                    pa.array(np.concatenate([windows[one], reach - known]), pa.int32()),
                    pa.array(np.concatenate([(place - first)[one], np.zeros(n, np.int64)]), pa.int32()),
                    none(anchor[one]),
                    none(digest[one, 0]),
                    none(digest[one, 1]),
                    pa.array(np.concatenate([times, np.zeros(n, np.int64)]), pa.int32()),
                ],
                names=["k1", "k2", "at", "windows", "before", "anchor", "d1", "d2", "times"],
            )


class SuffixArray:
    """Suffixes of several byte strings in order, with their common prefixes, which never leave a string."""

    def __init__(self, strings: list[bytes]):
        self.at = np.cumsum([0, *(len(s) + 1 for s in strings)])
        self.data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        n = len(self.data)
        self.left = np.repeat(self.at[1:] - 1, np.diff(self.at)) - np.arange(n)  # bytes up to the end of the string
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        key = np.zeros(n, np.uint64)
        for k in range(8):
            key = key << _U(8) | np.where(self.left > k, padded[k : n + k], 0).astype(np.uint64)
        # Fewer than eight bytes at the end of a string equal nothing else; among equal keys they come first.
        short = self.left < 8
        order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
        order = order[np.argsort(key[order], kind="stable")]
        new = np.ones(n, bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | short[order][:-1]
        self.ranks: list[np.ndarray] = []  # order of the first 8, 16, 32, ... bytes from each place
        size = 8
        while True:
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new) - 1
            self.ranks.append(rank.astype(np.int32))
            if new.all():
                break
            rank *= n + 1
            rank[:-size] += self.ranks[-1][size:] + 1
            order = np.argsort(rank, kind="stable")
            new[1:] = rank[order][1:] != rank[order][:-1]
            size *= 2
        self.order = order

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at the different places ``i`` and ``j``."""
        found = np.zeros(len(i), np.int64)
        last = len(self.data) - 1
        for k, rank in reversed(list(enumerate(self.ranks))):
            a, b = np.minimum(i + found, last), np.minimum(j + found, last)
            found += np.where(rank[a] == rank[b], 8 << k, 0)
        room = np.minimum(self.left[i], self.left[j])
        going = np.ones(len(i), bool)
        for _ in range(7):
            a, b = np.minimum(i + found, last), np.minimum(j + found, last)
            going &= (found < room) & (self.data[a] == self.data[b])
            found += going
        return found


MIXED = -1  # different bytes, or none, come before the suffixes of an interval


def maximal_repeats(common: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """Intervals (length, first, last) of suffixes in order that are maximal repeats.

    ``common[k]`` is the common prefix of suffixes k - 1 and k, 0 where a new
    group starts, and ``before`` the byte before each suffix, ``MIXED`` where
    there is none. A stack holds the open intervals. One that closes is
    reported if its suffixes follow different bytes, after all that it holds.
    """
    found = []
    stack: list[list[int]] = []  # length, first suffix, byte before
    for k in range(1, len(common) + 1):
        length = common[k] if k < len(common) else 0
        first, byte = k - 1, before[k - 1]
        while stack and stack[-1][0] > length:
            size, first, seen = stack.pop()
            byte = byte if byte == seen else MIXED
            if byte == MIXED:
                found.append((size, first, k - 1))
        if stack and stack[-1][0] == length:
            stack[-1][2] = byte if byte == stack[-1][2] else MIXED
        elif length:
            stack.append([length, first, byte])
    return found


def repeated_windows(strings: list[bytes], windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (string, begin, end) of the repeats that start in the first ``windows`` places of each string."""
    sa = SuffixArray(strings)
    asked = np.zeros(len(sa.data) + 1, np.int64)
    np.add.at(asked, sa.at[:-1], 1)
    np.add.at(asked, sa.at[:-1] + windows, -1)
    suffix = sa.order[np.cumsum(asked)[sa.order] > 0]
    common = np.zeros(len(suffix), np.int64)
    common[1:] = sa.common(suffix[:-1], suffix[1:])
    common[common < LENGTH] = 0
    before = np.where(np.isin(suffix, sa.at), MIXED, sa.data[suffix - 1].astype(np.int64))
    # Groups of one suffix, and those that follow one and the same byte, hold no maximal repeat.
    heads = np.flatnonzero(common == 0)
    low, high = np.minimum.reduceat(before, heads), np.maximum.reduceat(before, heads)
    sizes = np.diff(np.append(heads, len(suffix)))
    kept = np.repeat((sizes > 1) & ((low == MIXED) | (low != high)), sizes)
    suffix, common, before = suffix[kept], common[kept], before[kept]
    longest = np.zeros(len(suffix), np.int64)
    for length, first, last in reversed(maximal_repeats(common.tolist(), before.tolist())):
        longest[first : last + 1] = length
    begin, end = _merged(suffix[longest > 0], (suffix + longest)[longest > 0])
    string = np.searchsorted(sa.at, begin, "right") - 1
    return string, begin - sa.at[string], end - sa.at[string]


_SPANS = "k1 long, k2 long, begin int, end int"


def _compare(t: pa.Table) -> pa.Table:
    string, begin, end = repeated_windows(t.column("data").to_pylist(), t.column("windows").to_numpy())
    owner, at = t.select(["k1", "k2"]).take(pa.array(string)), t.column("at").to_numpy()[string]
    spans = [pa.array(at + x, pa.int32()) for x in (begin, end)]
    return pa.table([*owner.columns, *spans], names=["k1", "k2", "begin", "end"])


def _in_buckets(cut: DataFrame) -> DataFrame:
    """Repeats among pieces with equal anchors, which come into one bucket."""
    size = cut.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // BUCKET_BYTES))
    return cut.select("k1", "k2", "at", "windows", "data", bucket.alias("bucket")).groupBy("bucket").applyInArrow(_compare, _SPANS)


def _cut(batches):
    """The text of the listed pieces."""
    for b in batches:
        data, at = text_bytes(b.column(2))
        whole = memoryview(data)
        lists = b.column(3)
        listed = lists.flatten()
        row = np.repeat(np.arange(b.num_rows), lists.value_lengths().to_numpy())
        fields = dict(zip([f.name for f in listed.type], listed.flatten(), strict=True))
        first = at[row] + fields["at"].to_numpy()
        last = first + fields["windows"].to_numpy() + LENGTH - 1
        for start in range(0, len(row), 4096):
            some = slice(start, start + 4096)
            text = [bytes(whole[i:j]) for i, j in zip(first[some].tolist(), last[some].tolist(), strict=True)]
            keys = [b.column(k).take(pa.array(row[some])) for k in (0, 1)]
            rest = [fields[c].slice(start, 4096) for c in ("at", "windows", "before", "anchor", "crowd")]
            yield pa.RecordBatch.from_arrays(
                [*keys, *rest, pa.array(text, pa.binary())],
                names=["k1", "k2", "at", "windows", "before", "anchor", "crowd", "data"],
            )


def _whole(pieces: DataFrame) -> DataFrame:
    return pieces.select("k1", "k2", F.col("at").alias("begin"), (F.col("at") + F.col("windows") + (LENGTH - 1)).alias("end"))


def _halved(cut: DataFrame, size: int) -> DataFrame:
    """Pieces whose windows start within the same ``size`` places before the anchor, grouped by what these have in common."""
    farthest, nearest = F.col("before"), F.col("before") - F.col("windows") + 1
    parts = cut.withColumn("part", F.explode(F.sequence(F.floor(nearest / size).cast("int"), F.floor(farthest / size).cast("int"))))
    low = F.greatest(nearest, F.col("part") * size)
    parts = parts.withColumn("far", F.least(farthest, F.col("part") * size + (size - 1))).withColumn("n", F.col("far") - low + 1)
    skip = F.col("before") - F.col("far")
    parts = parts.select(
        "k1", "k2", "part", (F.col("at") + skip).alias("at"), F.col("n").alias("windows"), F.col("far").alias("before"),
        "anchor", F.substring("data", skip + 1, F.col("n") + (LENGTH - 1)).alias("data"),
    )
    shared = F.substring("data", F.col("before") - F.col("part") * size + 1, F.lit(LENGTH + 1 - size))
    return parts.withColumn("anchor", F.xxhash64("anchor", "part", shared)).drop("part").withColumn("digest", F.md5("data"))


def _crowded(cut: DataFrame) -> DataFrame:
    """Repeats among pieces that crowd their anchors, in parts small enough to be compared."""
    spans, size = None, 256
    while size and not cut.isEmpty():
        parts = stored(_halved(cut, size))
        distinct = parts.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "at")).alias("one"))
        crowds = distinct.groupBy("anchor").agg(F.count("*").alias("crowd")).where("crowd > 1")
        found = _whole(parts.join(distinct.where("copies > 1"), ["anchor", "digest"]))
        one = parts.join(distinct, ["anchor", "digest"]).where(F.struct("k1", "k2", "at") == F.col("one"))
        cut = stored(one.join(crowds, "anchor").select("k1", "k2", "at", "windows", "before", "anchor", "crowd", "data"))
        found = found.unionByName(_in_buckets(cut.where(F.col("crowd") <= CROWD)))
        spans = found if spans is None else spans.unionByName(found)
        cut, size = cut.where(F.col("crowd") > CROWD), size // 2
    return spans


def _spans(texts: DataFrame) -> DataFrame:
    """Repeated spans of every text (k1, k2, text), overlapping ones and repeats included."""
    long = texts.where(F.octet_length("text") >= LENGTH)
    found = stored(long.mapInArrow(_piece_rows, _PIECES))
    pieces = found.where("anchor is not null")
    distinct = pieces.groupBy("anchor", "d1", "d2").agg(
        F.sum("times").alias("copies"), F.min(F.struct("k1", "k2", "at", "windows", "before")).alias("one")
    )
    crowds = distinct.groupBy("anchor").agg(F.count("*").cast("int").alias("crowd")).where("crowd > 1")
    twice = pieces.join(distinct.where("copies > 1").select("anchor", "d1", "d2"), ["anchor", "d1", "d2"])
    spans = _whole(found.where("anchor is null")).unionByName(_whole(twice))
    listed = distinct.join(crowds, "anchor").select("one.*", "anchor", "crowd").groupBy("k1", "k2").agg(
        F.collect_list(F.struct("at", "windows", "before", "anchor", "crowd")).alias("pieces")
    )
    once = long.groupBy("k1", "k2").agg(F.first("text").alias("text"))
    schema = "k1 long, k2 long, at int, windows int, before int, anchor long, crowd int, data binary"
    cut = stored(once.join(listed, ["k1", "k2"]).mapInArrow(_cut, schema))
    spans = spans.unionByName(_in_buckets(cut.where(F.col("crowd") <= CROWD)))
    crowded = _crowded(cut.where(F.col("crowd") > CROWD))
    return spans if crowded is None else spans.unionByName(crowded)


def _without(batches):
    for b in batches:
        data, at = text_bytes(b.column(1))
        whole = memoryview(data)
        spans, kept = [], []
        for i, found in enumerate(b.column(2)):
            text, pairs = whole[at[i] : at[i + 1]], found.values
            begin, end = np.zeros((2, 0), np.int64)
            if found.is_valid and len(pairs):
                begin, end = _merged(*(x.to_numpy().astype(np.int64) for x in pairs.flatten()))
            cuts = zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True)
            kept.append(b"".join([text[x:y] for x, y in cuts]))
            spans.append([{"begin": x, "end": y} for x, y in zip(begin.tolist(), end.tolist(), strict=True)])
        kind = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))
        columns = [b.column(0), pa.array(np.diff(at)), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "n_bytes", "spans", "kept"])


def drop_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, spans and kept of every row.

    A byte is removed if it lies in a string of 400 bytes that also starts
    anywhere else, in the same text or another one. Texts are taken as UTF-8
    bytes, and strings are judged on the input. ``spans`` lists the removed
    runs (begin, end), ``kept`` is what is left of the ``n_bytes`` bytes; it
    may be cut within a character.

    A null text counts as an empty one. Repeated rows are repeats of each
    other. Other columns are left out, whatever their names.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(F.col(key).alias("key"), whole.alias("text"))
    rows = rows.select(F.xxhash64("key").alias("k1"), F.xxhash64("text").alias("k2"), "key", "text")
    spans = _spans(rows.drop("key")).groupBy("k1", "k2").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    kind = df.schema[key].dataType.simpleString()
    out = rows.join(spans, ["k1", "k2"], "left").select("key", "text", "spans").mapInArrow(
        _without, f"key {kind}, n_bytes long, spans array<struct<begin: int, end: int>>, kept binary"
    )
    return out.withColumnRenamed("key", key)
