"""Hand-worked cases, on made-up rows, of spellings, delivery accounts, provision changes and training rows."""

import datetime as dt

import pytest

from scorewatch.operators import categories, history
from scorewatch.sources import deliveries, schemas


def panel(spark, rows):
    """Loan snapshots from dicts; what a dict leaves out is null, but for the loading time and file."""
    names = schemas.LOAN_MONTHS.fieldNames()
    usual = {"loaded_at": dt.datetime(2024, 2, 1), "source_file": "a.csv"}
    return spark.createDataFrame([tuple((usual | r).get(c) for c in names) for r in rows], schemas.LOAN_MONTHS)


def month(k):
    return dt.date(2022 + (k - 1) // 12, (k - 1) % 12 + 1, 1)


def test_commonest_spelling_wins(spark):
    stored = ["card"] * 3 + ["Card", "CARD ", " card ", None, "", " ", "c ard", "007", "7", "ÉTÉ", "été"]
    raw = panel(spark, [{"loan_id": i, "product": p} for i, p in enumerate(stored)])
    once = categories.harmonise_categories(raw)
    assert once.columns == raw.columns
    found = [r["product"] for r in once.orderBy("loan_id").collect()]
    assert found == ["card"] * 6 + [None, "", "", "c ard", "007", "7", "ÉTÉ", "ÉTÉ"]
    assert categories.renamed_spellings(once).isEmpty()
    assert categories.harmonise_categories(raw.limit(0)).isEmpty()


def test_large_renaming_tables_give_the_same_result(spark, monkeypatch):
    raw = panel(spark, [{"loan_id": i, "sex": s} for i, s in enumerate(["f", "f", "F", "m ", None])])
    monkeypatch.setattr(categories, "BROADCAST_BYTES", -1)
    assert [r["sex"] for r in categories.harmonise_categories(raw).orderBy("loan_id").collect()] == ["f", "f", "f", "m ", None]


def test_every_delivered_row_is_accounted_for(spark):
    at = lambda m, d: dt.datetime(2024, m, d)
    jan = {"period": dt.date(2024, 1, 1)}
    rows = [
        jan | {"loan_id": 1, "balance": 1},
        jan | {"loan_id": 1, "balance": 1},  # a copy
        jan | {"loan_id": 1, "balance": 2, "loaded_at": at(3, 1), "source_file": "b.csv"},  # replaces it, late
        jan | {"loan_id": 2, "balance": 1},
        jan | {"loan_id": 2, "balance": 2},  # ties with the one before
        jan | {"loan_id": 3, "bad": 7},
        {"loan_id": 4},
    ]
    found = {r["source_file"]: tuple(r)[1:8] for r in deliveries.delivery_reconciliation(panel(spark, rows)).collect()}
    #                          rows, copies, rejected, conflicting, superseded, kept, late
    assert found == {"a.csv": (6, 1, 2, 2, 1, 0, 0), "b.csv": (1, 0, 0, 0, 0, 1, 1)}


def test_provision_changes_add_up(spark):
    m = 1_000_000
    first, second, third = (dt.date(2024, k, 1) for k in (1, 2, 4))  # no loan has a row in March
    full = {"balance": 10 * m, "lgd": 0.5, "score1": 100, "score2": 100}
    rows = [full | {"loan_id": i, "period": first} for i in (1, 2, 3)]
    rows += [full | {"loan_id": 1, "period": second, "balance": 20 * m, "lgd": 0.25, "score1": 300}]
    rows += [full | {"loan_id": 2, "period": second, "lgd": None}, full | {"loan_id": 4, "period": second}]
    rows += [full | {"loan_id": i, "period": third} for i in (3, 4)]
    a, b = (tuple(r) for r in history.provision_bridge(panel(spark, rows)).orderBy("period").collect())
    #                                  opening, new, gone, balance, lgd, score, unpriced, closing
    assert a == (second, *map(pytest.approx, (1.5, 0.5, -0.5, 0.5, -0.5, 0.5, -0.5, 1.5)))
    assert b == (third, *map(pytest.approx, (1.5, 0.5, -1.0, 0, 0, 0, 0, 1.0)))
    assert history.provision_bridge(panel(spark, rows[:3])).isEmpty()


def test_training_rows_look_ahead_only_for_the_target(spark):
    rows = [{"loan_id": 1, "period": month(k), "bad": int(k == 20), "score1": k, "balance": k} for k in (1, 3, 6, 7, 20)]
    rows += [{"loan_id": 2, "period": month(k), "bad": 0} for k in (2, 21)]
    # The latest month holds only a conflict, so month 21 is the latest of the panel.
    rows += [{"loan_id": 2, "period": month(30), "bad": 0, "balance": b} for b in (1, 2)]
    raw = panel(spark, rows)
    assert history.latest_clean_period(raw) == month(21)
    found = {(r.loan_id, r.period): r for r in history.behaviour_training_table(raw).collect()}
    assert set(found) == {(1, month(k)) for k in (1, 3, 6, 7)} | {(2, month(2))}
    r = found[1, month(7)]
    assert (r.months_on_book, r.months_seen, r.past_bad, r.score1_mean, r.score1_max) == (6, 3, 0, 16 / 3, 7)
    assert (r.score2_mean, r.score2_max, r.balance_mean, r.target) == (None, None, 16 / 3, 1)
    assert found[1, month(6)].target == 0 and found[2, month(2)].target == 0
    assert history.behaviour_training_table(raw.limit(0)).isEmpty()
