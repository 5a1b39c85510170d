"""Token alignment against comparing byte by byte; all texts are made up for the tests."""

import random
import sys
from collections import Counter

import numpy as np
import pytest

from scorewatch.llm import alignment

TEXTS = [
    "A plain sentence, with some unbelievable words. " * 8,
    "  leading blanks\n\n\ttabs and <|endoftext|> and <s> <0x41> as text",
    "naïve 日本語 👍🏽 Ünïcödé ▁ is a blank to one of them",
    "naïve 日本語 👍🏽 Ünïcödé 12345 x=y+1;",
    "", None, " ", "\n", "a", "a" * 3000,
]


def by_bytes(texts):
    """For each text the groups, and links as pairs of ids, found by the token that owns each byte."""
    with open(alignment.default_vocabularies()[0], "rb") as f, open(alignment.default_vocabularies()[1], "rb") as g:
        encoders = alignment.byte_level(f.read()), alignment.pieces(g.read())
    out = []
    for text in texts:
        sides = []
        for encode, table in encoders:
            ids = encode(text) if text else []
            sides.append((ids, [k for k, i in enumerate(ids) for _ in table[i]], b"".join(table[i] for i in ids)))
        (a, owns_a, x), (b, owns_b, y) = sides
        if not text or not x == y == b" " + text.encode():
            out.append(None)
            continue
        links = sorted(set(zip(owns_a, owns_b)))
        groups, last = [], (None, None)
        for i, j in links:
            if i != last[0] and j != last[1]:
                groups.append(([], []))
            groups[-1][0].extend([a[i]] * (i != last[0]))
            groups[-1][1].extend([b[j]] * (j != last[1]))
            last = i, j
        out.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    return out


def test_equals_comparing_bytes(spark):
    pytest.importorskip("tiktoken")
    pytest.importorskip("sentencepiece")
    rows = [(i, t, 1.0) for i, t in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links double")
    found = {r.doc_id: r for r in alignment.rate_links(alignment.aligned_tokens(docs)).collect()}
    wanted = by_bytes([t for _, t, _ in rows])
    counts = Counter(pair for w in wanted if w for pair in w[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, w in enumerate(wanted):
        r = tuple(found[i])[1:]
        if w is None:
            assert r == (0, 0, 0, "", 0, 0, 0)
            continue
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in w[2])
        links = w[3]
        n_best = sum(counts[p] == best[p[1]] for p in links)
        assert r == (w[0], w[1], len(w[2]), text, len(links), n_best, sum(counts[p] for p in links))
    assert wanted[2] is None and wanted[3] is not None
    empty = alignment.rate_links(alignment.aligned_tokens(docs.limit(0)))
    assert empty.count() == 0


def test_rare_pairs_are_joined(spark, monkeypatch):
    """The result is the same however many pairs count as common."""
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = alignment.aligned_tokens(docs)
    all_common = sorted(alignment.rate_links(aligned).collect())
    monkeypatch.setattr(alignment, "COMMON", 20)
    assert sorted(alignment.rate_links(aligned).collect()) == all_common


def test_links_of_random_ends():
    r = random.Random(3)
    for _ in range(300):
        size = r.randint(1, 60)
        a, b = (sorted({size, *r.sample(range(1, size + 1), r.randint(0, size))}) for _ in range(2))
        if r.random() < 0.3:
            b = list(a)
        left, right = (x.tolist() for x in alignment.linked(*alignment.align(np.array(a), np.array(b))))
        starts = lambda ends: [0, *ends]
        overlap = [
            (i, j) for i in range(len(a)) for j in range(len(b))
            if max(starts(a)[i], starts(b)[j]) < min(a[i], b[j])
        ]
        assert list(zip(left, right)) == overlap


def test_no_step_in_python_for_each_token():
    """Lists ten times as long are aligned in as many lines of Python."""
    def lines(size):
        r = random.Random(5)
        a, b = (np.array(sorted({size, *r.sample(range(1, size), size // 2)})) for _ in range(2))
        count = 0

        def step(frame, event, arg):
            nonlocal count
            count += event == "line"
            return step

        before = sys.gettrace()
        sys.settrace(step)
        try:
            alignment.linked(*alignment.align(a, b))
        finally:
            sys.settrace(before)
        return count

    assert lines(5000) == lines(500)
