"""Hard negatives against sorting all scores; all vectors are made up for the tests."""

import numpy as np
import pytest

from scorewatch.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score double, rank string"


def by_sorting(rows):
    usable = {}
    for key, label, vector, *_ in rows:
        if key is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        usable[key] = (str(label), [int(np.floor(256 * x)) for x in vector])
    out = set()
    for a in (k for k in usable if k % 100 == 0):
        label, anchor = usable[a]
        same_length = [k for k in usable if len(usable[k][1]) == len(anchor)]
        score = {k: sum(x * y for x, y in zip(anchor, usable[k][1])) for k in same_length}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if usable[k][0] == label and k != a][:5]:
            near = [k for k in order if usable[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out |= {(a, p, r, k, score[p], score[k]) for r, k in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("blocks", [(2048, 16384), (2, 50)])
def test_equals_sorting_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHORS", blocks[0])
    monkeypatch.setattr(negatives, "CANDIDATES", blocks[1])
    r = np.random.default_rng(4)
    centres = r.standard_normal((3, 12))
    rows = [(i * 20, int(i % 3), (centres[i % 3] + centres[0] + r.standard_normal(12)).tolist()) for i in range(300)]
    rows += [(7 + 20 * i, 1, rows[40][2]) for i in range(12)]  # equal vectors: ties by key
    rows += [(8 + 20 * i, 2, [1e9, -3e8] * 6) for i in range(2)] + [(6100, 1, [-1e9] * 12), (6200, None, [1.0] * 12)]
    rows += [(6300, 1, None), (6400, 1, [1.0, None]), (6500, 1, [float("nan")] * 12), (6600, 2, [float("inf")] * 12)]
    rows += [(None, 1, [1.0] * 12), (6700, 1, [2.0] * 3), (6701, 1, [2.0] * 3), (6702, 2, [1.9] * 3), (6800, 1, []), (6801, 1, [])]
    rows += [(6802, 2, []), rows[0], rows[0]]
    table = spark.createDataFrame([(*x, 0.5, "other") for x in rows], SCHEMA).repartition(7)
    found = [tuple(x) for x in negatives.hard_negatives(table, "vec_id % 100 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == by_sorting(rows)


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0.5, "x"), (2, 2, [1.0], 0.5, "x")], SCHEMA)
    assert negatives.hard_negatives(table, "vec_id % 100 = 0").count() == 0
    assert negatives.hard_negatives(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_lookups_give_exact_products():
    r = np.random.default_rng(1)
    a, b = r.integers(-300, 300, (5, 19)), r.integers(-70000, 70000, (40, 19))
    assert (negatives.unpack(negatives.pack(b), 19) == b).all()
    assert (negatives.scores(a, negatives.pack(b)) == b @ a.T).all()
