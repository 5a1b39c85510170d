"""Typed loads, exports that round-trip, the registry, and batch ingestion rules."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from scorewatch.sources import catalog, export, ingest, registry, schemas
from scorewatch.sources.tables import SchemaError, current_version, read_current, write_version

JAN = dt.date(2019, 1, 1)
T0 = dt.datetime(2019, 2, 1, 10, 30, 15, 123456)


def panel_row(**kw):
    base = dict(
        loan_id=1, period=JAN, product="card", branch_id=1001, applicant_id=7, sex="F", age=30,
        months_in_residence=40, months_in_the_job=10, marital_status="single", flag_res_phone="Y",
        quant_add_cards=1, profession_code="101", balance=7_000_000, lgd=0.3, is_sale=True, bad=0,
        score1=200, score2=300, loaded_at=T0, source_file="landing/a.csv", remarks=None,
    )
    base.update(kw)
    return tuple(base[f] for f in schemas.LOAN_MONTHS.fieldNames())


def test_load_fails_on_missing_column(spark, scratch):
    df = spark.createDataFrame([panel_row()], schemas.LOAN_MONTHS).drop("lgd")
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaError, match="'lgd'"):
        catalog.load_portfolio(spark, f"{scratch}/t")


def test_load_fails_on_mistyped_column(spark, scratch):
    df = spark.createDataFrame([panel_row()], schemas.LOAN_MONTHS).withColumn("balance", F.lit("7e6"))
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaError, match="'balance'"):
        catalog.load_portfolio(spark, f"{scratch}/t")


def test_load_widens_compatible_types(spark, scratch):
    df = spark.createDataFrame([panel_row()], schemas.LOAN_MONTHS).withColumn("score1", F.col("score1").cast("short"))
    df.write.parquet(f"{scratch}/t")
    out = catalog.load_portfolio(spark, f"{scratch}/t")
    assert out.schema == schemas.LOAN_MONTHS and out.first().score1 == 200


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, scratch, fmt):
    # Made-up remarks chosen to stress text formats: quotes, separators,
    # line breaks, surrounding blanks, non-ASCII text and empty strings.
    remarks = ['say "hi", then go', "line one\nline two", "  padded  ", "Ünïcødé – ✓", "", None, "back\\slash"]
    rows = [
        panel_row(loan_id=i, remarks=r, product=p, bad=b, period=pe, loaded_at=T0 + dt.timedelta(microseconds=i))
        for i, (r, p, b, pe) in enumerate(
            zip(remarks, [" card", "CARD ", None, "card", "auto", "", "sme"], [0, 1, None, 9, 0, 1, None],
                [JAN, JAN, dt.date(2019, 2, 1), None, JAN, JAN, dt.date(2019, 3, 1)])
        )
    ]
    rows.append(rows[0])  # an exact copy must come back twice
    df = spark.createDataFrame(rows, schemas.LOAN_MONTHS)
    back = export.export_report(df, f"{scratch}/out", fmt)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_replaces_the_folder(spark, scratch, fmt):
    """A plain read after two exports gives the second one, and the first one is still at hand beside it."""
    df = spark.createDataFrame([panel_row(loan_id=i) for i in range(5)], schemas.LOAN_MONTHS)
    export.export_report(df, f"{scratch}/out", fmt)
    back = export.export_report(df.where("loan_id > 2"), f"{scratch}/out", fmt)
    plain = spark.read.format(fmt).options(**export.READ_OPTIONS[fmt]).load(f"{scratch}/out")
    assert plain.count() == back.count() == 2
    (aside,) = glob.glob(f"{scratch}/out.until-*")
    assert spark.read.format(fmt).options(**export.READ_OPTIONS[fmt]).load(aside).count() == 5


def test_export_to_the_folder_it_reads(spark, scratch):
    df = spark.createDataFrame([panel_row(loan_id=i) for i in range(5)], schemas.LOAN_MONTHS)
    back = export.export_report(df, f"{scratch}/out")
    assert export.export_report(back.where("loan_id = 3"), f"{scratch}/out").count() == 1


def test_a_failed_write_leaves_the_folder(spark, scratch):
    df = spark.createDataFrame([panel_row()], schemas.LOAN_MONTHS)
    export.export_report(df, f"{scratch}/out")
    with pytest.raises(Exception):
        export.export_report(df.withColumn("age", F.raise_error("stop").cast("int")), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_registry_is_replaced_as_one(spark, scratch, sf001):
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    breaks = spark.createDataFrame([("score1", 0, 0.0)], registry.PART_SCHEMAS["breaks"])
    registry.save({"terms": terms, "breaks": breaks}, f"{scratch}/reg")
    registry.save({"terms": terms.where("model = 'score2'")}, f"{scratch}/reg")
    assert spark.read.parquet(f"{scratch}/reg/terms").select("model").distinct().collect() == [("score2",)]
    assert registry.load_part(spark, f"{scratch}/reg", "breaks").count() == 0
    with pytest.raises(ValueError):
        registry.save({"scores": terms}, f"{scratch}/reg")


def test_registry_round_trip_is_bit_identical(spark, scratch, sf001):
    terms = catalog.load_scorecard_terms(spark, f"{sf001}/scorecard_terms.parquet")
    back = registry.scorecard_roundtrip(spark, terms, f"{scratch}/reg")
    assert back.schema == schemas.SCORECARD_TERMS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, terms.collect()), key=repr)


def test_versions_without_commit_are_ignored(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    p1 = write_version(df, f"{scratch}/v")
    assert current_version(spark, f"{scratch}/v") == p1
    assert read_current(spark, f"{scratch}/w", df.schema).count() == 0


def test_snapshot_resolution(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [
        panel_row(loan_id=1, balance=1),                          # older version
        panel_row(loan_id=1, balance=2, loaded_at=later),         # latest: kept
        panel_row(loan_id=2), panel_row(loan_id=2),               # exact copies: one row
        panel_row(loan_id=3, source_file="a"), panel_row(loan_id=3, source_file="b", balance=5),  # tie on loaded_at: greater file wins
        panel_row(loan_id=4, remarks="x"), panel_row(loan_id=4, remarks="y"),  # tied versions differ: conflict
        panel_row(loan_id=5, bad=9),                              # invalid code
        panel_row(loan_id=6, period=dt.date(2019, 1, 15)),        # not first of month
        panel_row(loan_id=None),                                  # missing key
        panel_row(loan_id=7, score2=1001),                        # score out of range
        panel_row(loan_id=8, bad=None, score1=None),              # nulls are fine
    ]
    raw = spark.createDataFrame(rows, schemas.LOAN_MONTHS)
    kept, quarantine = ingest.resolve_snapshots(raw)
    got = {r.loan_id: r.balance for r in kept.collect()}
    assert got == {1: 2, 2: 7_000_000, 3: 5, 8: 7_000_000}
    reasons = sorted((r.loan_id or 0, r.reason) for r in quarantine.collect())
    assert reasons == [
        (0, "missing loan_id"),
        (4, "conflicting versions"),
        (4, "conflicting versions"),
        (5, "invalid bad code"),
        (6, "period not first of month"),
        (7, "score2 out of range"),
    ]


def test_applicant_resolution(spark):
    cols = schemas.APPLICANTS.fieldNames()
    def app(i, bad=0, notes=None):
        return (i, JAN, "F", 30, 1, 2, "single", "Y", 1, "101", bad, notes)
    rows = [app(1), app(1), app(2, notes="a"), app(2, notes="b"), app(3, bad=None), app(None), app(4, bad=1)]
    kept, q = ingest.resolve_applicants(spark.createDataFrame(rows, schemas.APPLICANTS))
    assert sorted(r.applicant_id for r in kept.collect()) == [1, 4]
    assert sorted((r.applicant_id or 0, r.reason) for r in q.collect()) == [
        (0, "missing applicant_id"), (2, "conflicting rows"), (2, "conflicting rows"), (3, "bad not 0 or 1")
    ]
    assert kept.columns == cols


def test_hot_loan_month_of_copies(spark):
    """One loan-month delivered thousands of times, plus a later restatement."""
    rows = [panel_row(loan_id=1)] * 4000 + [panel_row(loan_id=1, balance=9, loaded_at=T0 + dt.timedelta(days=1))]
    rows += [panel_row(loan_id=i) for i in range(2, 4002)]
    kept, quarantine = ingest.resolve_snapshots(spark.createDataFrame(rows, schemas.LOAN_MONTHS))
    got = {r.loan_id: r.balance for r in kept.collect()}
    assert len(got) == 4001 and got[1] == 9 and quarantine.count() == 0


def test_finding_the_few_conflicts_shuffles_no_whole_rows(spark):
    rows = [panel_row(loan_id=i) for i in range(2000)] + [panel_row(loan_id=7, balance=9)]
    kept, quarantine = ingest.resolve_snapshots(spark.createDataFrame(rows, schemas.LOAN_MONTHS))
    assert kept.count() == 1999 and quarantine.count() == 2
    assert "Exchange hashpartitioning" not in quarantine._jdf.queryExecution().executedPlan().toString()


def test_tied_versions_differing_only_in_null_positions_conflict(spark):
    a = panel_row(loan_id=1, age=30, months_in_residence=None)
    b = panel_row(loan_id=1, age=None, months_in_residence=30)
    kept, quarantine = ingest.resolve_snapshots(spark.createDataFrame([a, b], schemas.LOAN_MONTHS))
    assert kept.count() == 0
    assert sorted(r.reason for r in quarantine.collect()) == ["conflicting versions"] * 2


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_keeps_special_doubles(spark, scratch, fmt):
    rows = [panel_row(loan_id=i, lgd=v) for i, v in enumerate([float("nan"), float("inf"), -float("inf"), 0.1 + 0.2, None])]
    df = spark.createDataFrame(rows, schemas.LOAN_MONTHS)
    back = export.export_report(df, f"{scratch}/out", fmt)
    got = {r.loan_id: r.lgd for r in back.collect()}
    assert got[0] != got[0]  # NaN stays NaN
    assert got[1] == float("inf") and got[2] == -float("inf") and got[3] == 0.1 + 0.2 and got[4] is None
