"""Removal of long repeated strings against counting all windows; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

from scorewatch.llm import repeats


def invented(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


def by_counting(rows):
    size = repeats.LENGTH
    texts = [(key, (text or "").encode()) for key, text, *_ in rows]
    seen = Counter(t[i : i + size] for _, t in texts for i in range(len(t) - size + 1))
    out = []
    for key, t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        begins = [i for i in range(len(t)) if gone[i] and not (i and gone[i - 1])]
        ends = [i + 1 for i in range(len(t)) if gone[i] and not gone[i + 1]]
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((-1 if key is None else key, len(t), list(zip(begins, ends)), kept))
    return sorted(out)


def found(docs):
    rows = repeats.drop_repeats(docs).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows)


@pytest.fixture(scope="module")
def rows():
    shared = invented(1, 150)
    rows = [(i, invented(100 + i, 60) + shared + invented(200 + i, 40)) for i in range(40)]
    rows += [(100, "x " * 3000), (101, "x " * 700), (102, None), (103, ""), (104, "a" * 399), (105, "a" * 400), (105, "a" * 400)]
    rows += [(106, invented(2, 5000)), (107, shared[:410]), (108, shared[5:]), (None, invented(3, 90)), (None, invented(3, 90))]
    rows += [(109, invented(4, 100) + shared[100:505] + "!" + shared[100:505]), (110, "é日" * 200), (111, "日é" * 300)]
    return [(*r, 0.5, "other") for r in rows]


@pytest.mark.parametrize("crowd", [2048, 6])
def test_equals_counting_all_windows(spark, monkeypatch, rows, crowd):
    """Also when so few pieces may meet that most groups have to be halved again and again."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 30_000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, key double, kept string").repartition(5)
    assert found(docs) == by_counting(rows)


def test_tables_without_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, key double, kept string")
    assert found(docs.limit(0)) == []
    assert found(docs.where("doc_id = 103")) == [(103, 0, [], b"")]


def test_maximal_repeats_list_all_occurrences():
    """Every string of two bytes or more that can't be extended to either side, with all its places."""
    r = random.Random(6)
    for _ in range(100):
        strings = [bytes(r.choice(b"ab") for _ in range(r.randint(1, 14))) for _ in range(3)]
        sa = repeats.SuffixArray(strings)
        suffix = [int(i) for i in sa.order if sa.left[i] > 0]
        common = [0, *(int(x) for x in sa.common(sa.order[:-1], sa.order[1:])[-len(suffix) + 1 :])][: len(suffix)]
        before = [repeats.MIXED if i in sa.at else int(sa.data[i - 1]) for i in suffix]
        got = {
            (bytes(sa.data[suffix[a] : suffix[a] + n]), tuple(sorted(suffix[a : b + 1])))
            for n, a, b in repeats.maximal_repeats([c if c >= 2 else 0 for c in common], before)
        }
        places = {}
        for k, s in enumerate(strings):
            for i in range(len(s)):
                for j in range(i + 2, len(s) + 1):
                    places.setdefault(s[i:j], []).append((k, i))
        want = set()
        for text, at in places.items():
            left = {strings[k][i - 1] if i else (k, "start") for k, i in at}
            right = {strings[k][i + len(text)] if i + len(text) < len(strings[k]) else (k, "end") for k, i in at}
            if len(at) > 1 and len(right) > 1 and len(left) > 1:
                want.add((text, tuple(sorted(int(sa.at[k]) + i for k, i in at))))
        assert got == want
