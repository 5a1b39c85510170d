"""Streams: upserts with late and out-of-order versions, resume, replay, figures."""

import datetime as dt

from scorewatch.operators import kpis
from scorewatch.sources import ingest, schemas
from scorewatch.streaming import batches, snapshots
from scorewatch.streaming import kpis as kpi_stream

JAN = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 2, 1, 8, 0, 0, 250000)


# Made-up loan snapshot rows for the tests.
def row(loan_id, loaded_at, balance=1_000_000, source="d1", period=JAN, bad=0, remarks=None):
    values = dict(
        loan_id=loan_id, period=period, product="card", branch_id=1001, applicant_id=1, sex="F", age=30,
        months_in_residence=40, months_in_the_job=10, marital_status="single", flag_res_phone="Y",
        quant_add_cards=1, profession_code="101", balance=balance, lgd=0.3, is_sale=True, bad=bad,
        score1=200, score2=300, loaded_at=loaded_at, source_file=source, remarks=remarks,
    )
    return tuple(values[f] for f in schemas.LOAN_MONTHS.fieldNames())


def deliver(spark, landing, rows):
    spark.createDataFrame(rows, schemas.LOAN_MONTHS).coalesce(1).write.mode("append").parquet(landing)


def test_snapshot_stream_upserts_and_resumes(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    later = T0 + dt.timedelta(days=40)
    first = [row(1, T0, 10), row(2, T0, 20), row(3, T0, 30), row(4, T0, 40, remarks="x"), row(5, T0, bad=9)]
    second = [
        row(1, later, 11),                       # newer version replaces
        row(2, T0 - dt.timedelta(days=3), 19),   # an older version arriving late changes nothing
        row(4, T0, 40, remarks="y"),             # a tied, different version: conflict
        row(6, later, 60, period=dt.date(2023, 5, 1)),  # months late for its period
        row(3, T0, 30),                          # an exact copy counts once
    ]
    december = [row(7, T0, 70, period=dt.date(2023, 12, 1))]
    first += december
    deliver(spark, landing, first)
    snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()
    before = snapshots._months(spark, table)[1]
    deliver(spark, landing, second)
    snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()  # resumes
    snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()  # nothing new
    got = {r.loan_id: r.balance for r in snapshots.read_panel(spark, table).collect()}
    assert got == {1: 11, 2: 20, 3: 30, 6: 60, 7: 70}
    same_as_batch(spark, table, first + second)
    reasons = sorted((r.loan_id, r.reason) for r in snapshots.read_quarantine(spark, table).collect())
    assert reasons == [(4, "conflicting versions"), (4, "conflicting versions"), (5, "invalid bad code")]
    last, after = snapshots._months(spark, table)
    assert after["2023-12-01"] == before["2023-12-01"] and after["2024-01-01"] != before["2024-01-01"]  # only touched months
    delivered = batches.folder_of(spark, f"{table}/deliveries", last)
    snapshots._merge(spark, table, delivered, last)  # a replayed batch
    assert snapshots._months(spark, table) == (last, after)


def same_as_batch(spark, table, rows):
    """Panel and quarantine of the stream hold what the batch ingest makes of all rows."""
    plain = lambda df: sorted(map(repr, df.select(*sorted(df.columns)).collect()))
    panel, quarantine = ingest.resolve_snapshots(spark.createDataFrame(rows, schemas.LOAN_MONTHS))
    assert plain(snapshots.read_panel(spark, table)) == plain(panel)
    assert plain(snapshots.read_quarantine(spark, table)) == plain(quarantine)


def test_rows_delivered_once_are_written_once(spark, scratch):
    """Later batches write only the loan-months that they deliver again."""
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    later = T0 + dt.timedelta(days=1)
    waves = [[row(i, T0) for i in range(100)], [row(i, later) for i in range(95, 200)], [row(i, T0) for i in range(200, 300)]]
    for wave in waves:
        deliver(spark, landing, wave)
        snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()
    assert spark.read.parquet(*batches.committed(spark, f"{table}/panel")).count() == 5
    same_as_batch(spark, table, sum(waves, []))


def test_months_in_many_folders_are_written_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS", 2)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    rows = []
    for k in range(5):
        wave = [row(k, T0, 1), row(k + 1, T0 + dt.timedelta(days=k % 3), 2), row(9, T0, k // 2)]
        deliver(spark, landing, wave)
        rows += wave
        snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()
        same_as_batch(spark, table, rows)
    assert all(len(m.rows) + len(m.settled) <= 2 for m in snapshots._months(spark, table)[1].values())


def test_conflicts_come_and_go(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    later, last = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    waves = [
        [row(1, T0, 10), row(1, T0, 10), row(2, T0, 20)],
        [row(1, later, 11), row(1, later, 12), row(2, T0, 21)],  # both tie now; the older rows go along
        [row(1, later, 11), row(2, last, 22)],  # the second is settled by a later version
        [row(1, T0, 9), row(2, last, 23), row(3, None)],
    ]
    rows = []
    for wave in waves:
        deliver(spark, landing, wave)
        rows += wave
        snapshots.stream_loan_snapshots(spark, landing, table, ckpt).awaitTermination()
        same_as_batch(spark, table, rows)


def test_kpi_stream_counts_late_rows_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    a = [row(i, T0, 1_000_000 + i) for i in range(50)]
    b = [row(100 + i, T0, 2_000_000, period=dt.date(2023, 12, 1)) for i in range(20)] + a[:5]
    deliver(spark, landing, a)
    kpi_stream.stream_portfolio_kpis(spark, landing, table, ckpt).awaitTermination()
    deliver(spark, landing, b)
    kpi_stream.stream_portfolio_kpis(spark, landing, table, ckpt).awaitTermination()
    kpi_stream.stream_portfolio_kpis(spark, landing, table, ckpt).awaitTermination()
    streamed = sorted(map(tuple, kpi_stream.read_kpis(spark, table).collect()))
    batch = sorted(map(tuple, kpis.portfolio_kpi_summary(spark.createDataFrame(a + b, schemas.LOAN_MONTHS)).collect()))
    assert streamed == batch
    assert {r.period: r.n for r in kpi_stream.read_kpis(spark, table).collect()} == {JAN: 55, dt.date(2023, 12, 1): 20}
