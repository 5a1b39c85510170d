"""Alignment of two tokenizers' tokens on the same texts, by skipping along diagonals.

Both token lists are compared by the byte offsets at which tokens end. Where
the tokenizers agree, the two lists of ends run in parallel at a fixed shift
of their indexes, along a diagonal. The diagonals of a text are found at once,
and each is linked and jumped over as a whole. Between them, only the ends that
one list has alone are looked up in the other.

Two tokens are linked where their bytes overlap. How often a pair of ids is
linked in the whole corpus tells good matches from chance ones. The commonest
pairs, of which there is a bounded number, are looked up in every task; all
others are joined.

Works with byte-level vocabularies of the ``tokenizers`` library whose ids
follow the order of their merges, such as ``byte_bpe_50k.json``, and with
``sentencepiece`` models with byte fallback.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.bpe import _byte_letters
from scorewatch.llm.stored import stored

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level vocabulary cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS = 256  # texts whose tokens are held at a time
COMMON = 1 << 18  # pairs of ids that are looked up instead of joined, at most
IDS = 1 << 20  # a pair of ids (a, b) is kept as a * IDS + b


def default_vocabularies() -> tuple[str, str]:
    """The two vocabulary files in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, FIRST), os.path.join(folder, SECOND)


def byte_level(spec: bytes) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """Encoder of a byte-level vocabulary, and the bytes of each id; special tokens are plain text to it."""
    import tiktoken

    tok = json.loads(spec)
    letters = {c: b for b, c in _byte_letters().items()}
    special = {t["content"] for t in tok["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in tok["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()), table


def pieces(model: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encoder of a sentencepiece model, which puts a blank before the text itself, and the bytes of each id."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [
        bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in ((i, sp.id_to_piece(i)) for i in range(sp.get_piece_size()))
    ]
    return sp.encode, table


class Spelling:
    """The bytes of all tokens of a vocabulary, end to end."""

    def __init__(self, table: list[bytes]):
        self.size = np.array(list(map(len, table)), np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(table), np.uint8)

    def ends(self, ids: np.ndarray, whole: np.ndarray) -> np.ndarray | None:
        """Where each token ends in the bytes ``whole``; None if the tokens don't spell them."""
        size = self.size[ids]
        ends = np.cumsum(size)
        if not len(ends) or ends[-1] != len(whole):
            return None
        at = np.arange(len(whole)) + np.repeat(self.start[ids] - ends + size, size)
        return ends if np.array_equal(self.data[at], whole) else None


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between overlapping tokens of two lists of ends that cover the same bytes.

    They come as runs of neighbours: first index in either list, and length.
    """
    held = np.zeros((2, a[-1] + 1), bool)
    held[0, b], held[1, a] = True, True
    shared_a, shared_b = held[0, a], held[1, b]
    i, j = np.flatnonzero(shared_a), np.flatnonzero(shared_b)
    heads = np.flatnonzero(np.append(True, (i[1:] - i[:-1] != 1) | (j[1:] - j[:-1] != 1)))
    alone_a, alone_b = np.flatnonzero(~shared_a), np.flatnonzero(~shared_b)
    left = np.concatenate([i[heads], alone_a, np.searchsorted(a, b[alone_b])])
    right = np.concatenate([j[heads], np.searchsorted(b, a[alone_a]), alone_b])
    lengths = np.ones(len(left), np.int64)
    lengths[: len(heads)] = np.append(heads[1:], len(i)) - heads
    order = np.argsort(left + right)
    return left[order], right[order], lengths[order]


def linked(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of the linked tokens in both lists, from the runs that ``align`` gives."""
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(left, lengths) + step, np.repeat(right, lengths) + step


class Writer:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, first_ids: int, second_ids: int):
        self.second = 2 * first_ids
        parts = [f"{i}{mark}" for i in range(first_ids) for mark in ",|"]
        parts += [f"{i}{mark}" for i in range(second_ids) for mark in ",;"]
        self.parts = np.array(parts, "S")  # filled up with zero bytes to one width

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups of the ids ``a`` and ``b``, given the index of each group's last token in either list."""
        parts = np.empty(len(a) + len(b), np.int64)
        a, b = 2 * a, 2 * b + self.second
        a[last_a] += 1
        b[last_b] += 1
        # A group's first tokens stand after all second ones of earlier groups, its second ones after its own first ones.
        parts[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = a
        parts[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b
        return self.parts[parts].tobytes().translate(None, b"\0")[:-1].decode()


_ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: long>>"
_LINKS = pa.struct({"pair": pa.int64(), "times": pa.int64()})


def aligned_tokens(
    df: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None, second: str | None = None
) -> DataFrame:
    """``key``, n_a, n_b, n_groups, groups and links of every row.

    n_a and n_b count the tokens of the two vocabularies (files ``first`` and
    ``second``) in a blank followed by the text. ``groups`` writes the
    smallest groups of tokens that cover the same bytes, as ids:
    ``a1,a2|b1;a3|b2,b3``. ``links`` tells how often each pair of ids overlaps
    (``pair`` is a * ``IDS`` + b).

    A null or empty text, or one that either vocabulary does not reproduce
    byte by byte, has no tokens: zeros, an empty string and no links. Repeated
    rows are aligned alike; other columns are left out, whatever their names.
    """
    defaults = default_vocabularies() if first is None or second is None else ("", "")
    context = df.sparkSession.sparkContext
    specs = []
    for path in (first or defaults[0], second or defaults[1]):
        with open(path, "rb") as f:
            specs.append(context.broadcast(f.read()))

    def one(text: str, encoders, writer) -> tuple:
        whole, ids, ends = np.frombuffer(b" " + text.encode(), np.uint8), [], []
        for encode, spelling in encoders:
            ids.append(np.array(encode(text), np.int64))
            ends.append(spelling.ends(ids[-1], whole))
            if ends[-1] is None:
                return 0, 0, 0, "", None
        a, b = ids
        left, right = linked(*align(*ends))
        last = ends[0][left] == ends[1][right]
        pairs, times = np.unique(a[left] * IDS + b[right], return_counts=True)
        groups = writer.groups(a, b, left[last], right[last])
        return len(a), len(b), int(last.sum()), groups, (pairs, times)

    def work(batches):
        encoders = [(encode, Spelling(t)) for encode, t in (byte_level(specs[0].value), pieces(specs[1].value))]
        writer = Writer(*(len(spelling.size) for _, spelling in encoders))
        for b in (x.slice(i, ROWS) for x in batches for i in range(0, x.num_rows, ROWS)):
            rows = [one(t, encoders, writer) if t else (0, 0, 0, "", None) for t in (x.as_py() for x in b.column(1))]
            links = [r[4] or (np.zeros(0, np.int64),) * 2 for r in rows]
            at = np.cumsum([0, *(len(x[0]) for x in links)])
            flat = pa.StructArray.from_arrays([np.concatenate([x[k] for x in links]) for k in (0, 1)], fields=list(_LINKS))
            columns = [
                *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                pa.array([r[3] for r in rows], pa.string()),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), flat),
            ]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names=names)

    names = [key, "n_a", "n_b", "n_groups", "groups", "links"]
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, {_ALIGNED}"
    return df.select(df[key], df[text]).mapInArrow(work, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with n_links, n_best and count_sum in place of ``links``.

    A pair of ids counts as often as all rows link it. ``n_best`` counts a
    row's links whose pair is the commonest one of its second id (ties
    included), ``count_sum`` adds up the counts of all its links.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()))
    links = rows.select("__row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    best = counts.groupBy((F.col("pair") % IDS).alias("second")).agg(F.max("count").alias("most"))
    counts = counts.withColumn("second", F.col("pair") % IDS).join(F.broadcast(best), "second")  # a vocabulary's size at most
    counts = stored(counts.select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    # Fewer than COMMON pairs can hold more than this share of all links.
    least = (counts.agg(F.sum("count")).first()[0] or 0) / COMMON
    common = F.broadcast(counts.where(F.col("count") > least))
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.where(F.col("count") <= least), "pair")
    sums = [
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    ]
    rated = links.join(common, "pair").groupBy("__row").agg(*sums).unionByName(rare.groupBy("__row").agg(*sums))
    names = ["n_links", "n_best", "count_sum"]
    rated = rated.groupBy("__row").agg(*[F.sum(c).alias(c) for c in names])
    kept = rows.drop("links").join(rated, "__row", "left")
    return kept.select(*[c for c in aligned.columns if c != "links"], *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
