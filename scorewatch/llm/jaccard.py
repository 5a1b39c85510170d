"""Groups of near-duplicate texts: an exact Jaccard join of word shingles with a token-group matrix.

1. Texts with equal shingle sets are one text from here on.
2. Similar texts are put into groups: texts with equal min-hashes are compared
   with the smallest and the largest of their bucket and joined if similar.
3. The token-group matrix holds, for each token, the groups whose union has it.
   A text's overlap with a group's union bounds its overlap with every member;
   only groups whose bound reaches the threshold are opened, and their members
   compared with the text.
4. A token that many groups hold would multiply the matrix. Texts that meet in
   such tokens form a family, whose sets are compared block by block instead.
5. Links from all comparisons make the components.

The matrix holds only the leading tokens of each set, in one order for all
texts: if two sets are similar enough, their leading quarters must meet. The
commonest tokens come last in that order, so passages shared by many texts
open no groups. The order decides what is compared, never what is linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm import grams
from scorewatch.llm.components import components
from scorewatch.llm.stored import stored

WORDS = 5
PERCENT = 75
BANDS, ROWS = 6, 3
COMMON_TOKENS = 100_000  # the commonest tokens by count, moved to the end of the order
CROWDED = 32  # groups that hold a token, above which its texts are compared as a family
BLOCK_TOKENS = 1 << 16  # of a family's sets in a block
FILTER_BITS = 1 << 25  # of the filter that finds the texts to compare
_COMMON = np.uint64(1 << 62)
_EIGHTHS = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    return [np.unique(s) for s in grams.shingles(texts, WORDS)]


def _common_tokens(rows: DataFrame) -> np.ndarray:
    """The tokens found most often within the batches of all texts; at most ``COMMON_TOKENS``."""

    def count(batches):
        for b in batches:
            sets = _sets(b.column(1))
            cuts = [[0, *np.searchsorted(s, _EIGHTHS).tolist(), len(s)] for s in sets]
            # An eighth of the tokens at a time, to bound memory.
            for k in range(len(_EIGHTHS) + 1):
                some = [s[c[k] : c[k + 1]] for s, c in zip(sets, cuts, strict=True)]
                token, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *some]), return_counts=True)
                often = n > 2
                columns = [pa.array(token[often].view(np.int64)), pa.array(n[often].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["token", "n"])

    counts = rows.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def _leading(sets: list[np.ndarray], common: np.ndarray) -> list[np.ndarray]:
    """Of each set the first tokens by hash, common ones last: so many that two similar sets meet in them."""
    out = []
    for tokens in sets:
        keys = tokens >> np.uint64(2)
        if len(common):
            at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            keys = np.where(common[at] == tokens, keys | _COMMON, keys)
        out.append(np.sort(keys)[: len(keys) - -(-len(keys) * PERCENT // 100) + 1] if len(keys) else keys)
    return out


def _leading_tokens(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """A row for each text and leading token."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def work(batches):
        for b in batches:
            for first, part in grams.runs(b.column(1)):
                leads = _leading(_sets(part), shared.value)
                docs = b.column(0).slice(first, len(part)).take(
                    pa.array(np.repeat(np.arange(len(leads)), [len(x) for x in leads]))
                )
                tokens = np.concatenate([np.zeros(0, np.uint64), *leads])
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), docs], names=["token", "doc"])

    return rows.where("doc is not null").mapInArrow(work, "token long, doc long")


def _profiles(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """Per text: size and fingerprint of its set, min-hash bands, and the last of its leading tokens."""
    shared = rows.sparkSession.sparkContext.broadcast(common)
    seeds = grams.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    schema = "doc long, n long, f1 long, f2 long, bands array<long>, last long"

    def work(batches):
        common = shared.value
        for b in batches:
            for first, part in grams.runs(b.column(1)):
                sets = _sets(part)
                n = np.array([len(s) for s in sets], np.int64)
                flat = np.concatenate([np.zeros(0, np.uint64), *sets])
                heads = (np.cumsum(n) - n)[n > 0]
                over = lambda f, x: f.reduceat(x, heads) if len(heads) else x[:0]
                spread = np.zeros((3, len(n)), np.uint64)
                spread[0, n > 0] = over(np.add, grams.mix(flat))
                spread[1, n > 0] = over(np.bitwise_xor, grams.mix(flat + np.uint64(7)))
                bands = np.zeros((len(n), BANDS), np.uint64)
                for k, seed in enumerate(seeds):
                    low = np.zeros(len(n), np.uint64)
                    low[n > 0] = over(np.minimum, grams.mix(flat ^ seed))
                    bands[:, k // ROWS] = grams.mix(bands[:, k // ROWS] + low + np.uint64(k // ROWS))
                ends = [lead[-1] if len(lead) else 0 for lead in _leading(sets, common)]
                ints = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0).slice(first, len(part)).cast(pa.int64()),
                        pa.array(n),
                        ints(spread[0]),
                        ints(spread[1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), ints(bands.reshape(-1))
                        ),
                        ints(np.array(ends, np.uint64)),
                    ],
                    names=["doc", "n", "f1", "f2", "bands", "last"],
                )

    return rows.mapInArrow(work, schema)


def _packed_sets(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """``doc`` and its sorted shingles as the bytes of 64-bit integers, for all texts of ``asked`` and maybe some more.

    The asked keys go to the texts as a bit filter of fixed size, so only the
    sets of these texts are shuffled, and no text is.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = asked.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = words.toPandas()
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def pack(batches):
        for b in batches:
            at = b.column(2).to_numpy()
            b = b.filter(pa.array(shared.value[at >> 6] >> (at & 63) & 1 == 1))
            sets = [s.tobytes() for s in _sets(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.binary())], names=["doc", "tokens"])

    return rows.select("doc", "text", place.alias("place")).mapInArrow(pack, "doc long, tokens binary")


def similar(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts whose shingle sets are similar enough, by their whole sets."""

    def compare(batches):
        for b in batches:
            keep = []
            for x, y in zip(b.column(2), b.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    sets = _packed_sets(rows, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")))
    left = pairs.join(sets.toDF("a", "x"), "a")
    return left.join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _bucket_pairs(texts: DataFrame) -> DataFrame:
    """Each text with four texts of each of its min-hash buckets: the first and last by key and by its hash."""
    banded = texts.select("doc", F.explode("bands").alias("band"))
    order = F.xxhash64("doc")
    ends = [F.min("doc"), F.max("doc"), F.min_by("doc", order), F.max_by("doc", order)]
    ends = banded.groupBy("band").agg(F.count("*").alias("size"), F.array(*ends).alias("ends")).where("size > 1")
    found = banded.join(ends, "band").select("doc", F.explode(F.array_distinct("ends")).alias("b"))
    return found.where("doc <> b").select(F.greatest("doc", "b").alias("a"), F.least("doc", "b").alias("b")).distinct()


def _shared_tokens(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """The leading tokens found in two groups or more: token, doc, its group and size, and the number of groups."""
    same = Window.partitionBy("token")
    tokens = tokens.withColumns({"lo": F.min("doc").over(same), "hi": F.max("doc").over(same)}).where("lo < hi")
    tokens = stored(tokens.select("token", "doc").join(texts.select("doc", "grp", "n"), "doc"))
    held = tokens.groupBy("token", "grp").agg(F.lit(1).alias("one")).groupBy("token").agg(F.count("*").alias("groups"))
    return stored(tokens.join(held.where("groups > 1"), "token"))


def _family_links(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links (a, b) between different groups among texts that meet in crowded tokens.

    A family is spread over blocks of about ``BLOCK_TOKENS`` tokens, and every
    pair of blocks is one row of work, so no task needs to hold a whole family.
    """
    met = crowded.select("doc", F.min("doc").over(Window.partitionBy("token")).alias("first"))
    families = components(met).toDF("doc", "family")
    members = crowded.select("doc", "grp", "n").distinct().join(families, "doc", "left")
    members = members.withColumn("family", F.coalesce("family", "doc")).checkpoint()
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).alias("blocks"))
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
    sets = _packed_sets(rows, members)
    work = (
        dealt.join(sets, "doc")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .agg(F.collect_list(F.struct("doc", "grp", F.col("block"), "tokens")).alias("texts"))
    )

    def compare(batches):
        for x in (b.slice(k, 1) for b in batches for k in range(b.num_rows)):
            doc, grp, block, tokens = x.column(1).flatten().flatten()
            doc, grp, right = doc.to_numpy(), grp.to_numpy(), block.to_numpy() == x.column(0)[0].as_py()
            sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in tokens]
            b = np.flatnonzero(right)
            a = b if right.all() else np.flatnonzero(~right)
            linked = _similar_sets([sets[k] for k in a], [sets[k] for k in b]) & (grp[a][:, None] != grp[b])
            i, j = np.nonzero(linked)
            yield pa.RecordBatch.from_arrays([pa.array(doc[a[i]]), pa.array(doc[b[j]])], names=["a", "b"])

    return work.select("j", "texts").mapInArrow(compare, "a long, b long")


def _similar_sets(left: list[np.ndarray], right: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) are similar enough."""
    empty = np.zeros(0, np.uint64)
    known = np.intersect1d(np.concatenate([empty, *left]), np.concatenate([empty, *right]))
    both = np.zeros((len(left), len(right)))
    for k in range(0, len(known), width):
        part = known[k : k + width]
        x, y = (_incidence(sets, part) for sets in (left, right))
        both += x @ y.T
    n, m = (np.array([len(s) for s in sets], np.float64) for sets in (left, right))
    return 100 * both >= PERCENT * (n[:, None] + m - both)


def _incidence(sets: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
    """1 where a set (row) holds a token (column); both are sorted."""
    out = np.zeros((len(sets), len(tokens)), np.float32)
    for row, s in zip(out, sets, strict=True):
        s = s[np.searchsorted(s, tokens[0]) : np.searchsorted(s, tokens[-1], "right")]
        at = np.searchsorted(tokens, s)
        row[at[tokens[at] == s]] = 1
    return out


def _opened(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of texts of different groups that the token-group matrix can't rule out."""
    # One row of the matrix: a token, a group whose union holds it, the smallest member that does.
    matrix = tokens.groupBy("token", F.col("grp").alias("other")).agg(F.min("n").alias("least"))
    overlap = (
        tokens.join(matrix, "token")
        .where(F.col("grp") != F.col("other"))
        .groupBy("doc", "grp", "n", "other")
        .agg(F.count("*").alias("met"), F.min("least").alias("least"))
    )
    # Outside its leading tokens a text can share ceil(0.75 n) - 1 more.
    most = F.col("met") + F.ceil(F.col("n") * PERCENT / 100) - 1
    fewest = F.greatest(F.col("least"), F.ceil(F.col("n") * PERCENT / 100))
    qualify = overlap.where(most * (100 + PERCENT) >= PERCENT * (F.col("n") + fewest)).select("doc", "n", "other")
    members = texts.select(
        F.col("doc").alias("b"), F.col("grp").alias("other"), F.col("n").alias("m"), F.col("last").alias("end_b")
    )
    ends = texts.select("doc", F.col("last").alias("end_a"))
    # The text whose leading tokens end first is the one that asks.
    return (
        qualify.join(members, "other")
        .where((100 * F.col("n") >= PERCENT * F.col("m")) & (100 * F.col("m") >= PERCENT * F.col("n")))
        .join(ends, "doc")
        .where("end_a <= end_b")
        .select(F.greatest("doc", "b").alias("a"), F.least("doc", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id for every row.

    Two texts are linked if their sets of five-word shingles (A-Z folded) have
    a Jaccard similarity of 0.75 or more; component_id is the smallest key that
    can be reached by links, the row's own key included. A text of one to four
    words is one shingle. A null or empty text has no shingles and no links.
    Rows with the same key count as one vertex; a null key has a null
    component. Other columns are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    common = _common_tokens(rows)
    profiles = _profiles(rows, common).checkpoint()
    sized = profiles.where("n > 0 and doc is not null")
    classes = sized.groupBy("n", "f1", "f2").agg(F.min("doc").alias("rep"))
    known = sized.join(classes, ["n", "f1", "f2"])
    copies = known.where("doc <> rep").select("doc", "rep")
    texts = known.where("doc = rep").select("doc", "n", "bands", "last").checkpoint()

    first = components(similar(rows, _bucket_pairs(texts))).toDF("doc", "grp")
    grouped = texts.join(first, "doc", "left").select("doc", "n", "last", F.coalesce("grp", "doc").alias("grp"))
    grouped = grouped.checkpoint()
    tokens = _shared_tokens(_leading_tokens(rows, common), grouped)
    second = similar(rows, _opened(tokens.where(F.col("groups") <= CROWDED), grouped))
    third = _family_links(rows, tokens.where(F.col("groups") > CROWDED))
    links = copies.toDF("a", "b").union(first.toDF("a", "b")).union(second.select("a", "b")).union(third)
    found = components(links).toDF("doc", "component")
    return profiles.select("doc", "n").join(found, "doc", "left").select(
        F.col("doc").cast(docs.schema[key].dataType).alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
    )
