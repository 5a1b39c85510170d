"""Batch ingestion of raw deliveries into clean tables, with quarantine.

Validation is a projection (a reason column, null for good rows). Choosing the
latest version of each loan-month is one window over (loan_id, period), a
single shuffle on a high-cardinality key, so no single month or branch lands
in one task. Rows that are exact copies count once; versions that still tie
but differ are a conflict and are quarantined instead of guessed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.functions.expressions import row_hash
from scorewatch.llm.stored import stored
from scorewatch.sources import schemas
from scorewatch.sources.tables import load_table, read_version, write_version


@dataclass
class IngestResult:
    """The written version and the two tables read back from it."""

    path: str
    table: DataFrame
    quarantine: DataFrame


CLEAN = "clean"
QUARANTINE = "quarantine"


def _write_staged(
    spark: SparkSession, clean: DataFrame, quarantine: DataFrame, root: str, schema, partition_by
) -> IngestResult:
    """Write clean rows and quarantined rows (with reason) in one job.

    Both come from the same plan, so its shuffles run once (Spark reuses the
    identical exchange); they land under ``status=clean`` and
    ``status=quarantine`` of one new version of ``root``.
    """
    staged = clean.withColumn("reason", F.lit(None).cast("string")).withColumn(
        "status", F.lit(CLEAN)
    ).unionByName(quarantine.withColumn("status", F.lit(QUARANTINE)))
    path = write_version(staged, root, ["status", *partition_by])
    return IngestResult(path, read_clean(spark, path, schema), read_quarantine(spark, path, schema))


def _read_status(spark: SparkSession, version_path: str, schema, status: str) -> DataFrame:
    # The explicit schema also covers a version without rows of this status, or without any.
    stored = T.StructType([*schema.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return read_version(spark, version_path, stored).where(F.col("status") == status)


def read_clean(spark: SparkSession, version_path: str, schema) -> DataFrame:
    """The clean table of an ingest version, at its declared schema."""
    return _read_status(spark, version_path, schema, CLEAN).select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, version_path: str, schema) -> DataFrame:
    """The rejected rows of an ingest version, each with its reason."""
    return _read_status(spark, version_path, schema, QUARANTINE).select(*schema.fieldNames(), "reason")


def snapshot_reason(df: DataFrame) -> Column:
    """Why a raw loan snapshot row is unusable; null for a good row."""
    s1, s2 = F.col("score1"), F.col("score2")
    return (
        F.when(F.col("loan_id").isNull(), F.lit("missing loan_id"))
        .when(F.col("period").isNull(), F.lit("missing period"))
        .when(F.col("loaded_at").isNull(), F.lit("missing loaded_at"))
        .when(F.dayofmonth("period") != 1, F.lit("period not first of month"))
        .when(F.col("bad").isNotNull() & ~F.col("bad").isin(0, 1), F.lit("invalid bad code"))
        .when(s1.isNotNull() & ((s1 < 0) | (s1 > 1000)), F.lit("score1 out of range"))
        .when(s2.isNotNull() & ((s2 < 0) | (s2 > 1000)), F.lit("score2 out of range"))
    )


def _row_hash(cols) -> list[Column]:
    """Two independent hashes of the whole row (96 bits), non-negative."""
    return [row_hash(cols).alias("h1"), row_hash(cols, second=True).alias("h2")]


def latest_versions(
    good: DataFrame,
    key: tuple[str, ...] = ("loan_id", "period"),
    version: tuple[str, ...] = ("loaded_at", "source_file"),
) -> tuple[DataFrame, DataFrame]:
    """(kept, conflicts): the latest version per key, and the rows of keys
    whose tied latest versions differ (reason 'conflicting versions').

    Two grouped aggregates with map-side partial aggregation. The first carries
    only versions and a 96-bit row hash: the largest and smallest hash among
    the latest rows of a key tell whether they are all copies. The keys where
    they aren't are stored, so Spark knows how few they are and need not
    shuffle whole rows to find theirs. The second takes the latest row of the
    other keys. A key holding a large share of the rows is reduced in every map
    task before the shuffle, so it does not overload one task.
    """
    cols = good.columns
    v = [F.col(c) for c in version]
    agg = good.select(*key, *version, *_row_hash(cols)).groupBy(*key).agg(
        F.max(F.struct(*v, F.col("h1"), F.col("h2"))).alias("hi"),
        F.max(F.struct(*v, (-F.col("h1")).alias("n1"), (-F.col("h2")).alias("n2"))).alias("lo"),
    )
    # hi holds the largest hash among the latest rows, lo the negated smallest
    same = (F.col("hi.h1") == -F.col("lo.n1")) & (F.col("hi.h2") == -F.col("lo.n2"))
    tied = stored(agg.where(~same).select(*key))
    rest = [F.col(f"`{c}`") for c in cols if c not in (*key, *version)]
    top = good.groupBy(*key).agg(F.max(F.struct(*v, F.struct(*rest).alias("row"))).alias("top"))
    latest = top.select(*key, *[F.col("top")[c].alias(c) for c in version], "top.row.*").select(*cols)
    kept = latest.join(tied, list(key), "left_anti").select(*cols)
    conflicts = good.join(tied, list(key), "left_semi").select(*cols, F.lit("conflicting versions").alias("reason"))
    return kept, conflicts


def resolve_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(panel, quarantine) from raw loan snapshot rows."""
    checked = raw.withColumn("reason", snapshot_reason(raw))
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    kept, conflicts = latest_versions(good)
    return kept, bad.unionByName(conflicts)


def version_views(raw: DataFrame, columns: Sequence[str], views: Mapping[str, Column]) -> DataFrame:
    """loan_id, period and, for each view, the row that :func:`resolve_snapshots` keeps of the view's rows.

    A view is a condition on raw rows, such as a loading date. Its column is a
    struct of ``columns`` and of h1 and h2, a hash of everything in the row
    but loaded_at and source_file; it is null where the view has no usable
    row or only conflicting ones. All views come from one grouping, which
    carries only ``columns``, so this is the cheap way to read a few columns of
    the clean panel.
    """
    version = ["loaded_at", "source_file"]
    content = [c for c in raw.columns if c not in version]
    rows = raw.where(snapshot_reason(raw).isNull()).select(
        "loan_id", "period", *version, F.struct(*columns).alias("row"), *_row_hash(content),
        *[seen.alias(f"in_{name}") for name, seen in views.items()],
    )
    aggs = []
    for name in views:
        seen = F.col(f"in_{name}")
        aggs += [
            F.max(F.when(seen, F.struct(*version, "h1", "h2", "row"))).alias(f"top_{name}"),
            F.max(F.when(seen, F.struct(*version, (-F.col("h1")).alias("n1"), (-F.col("h2")).alias("n2")))).alias(f"low_{name}"),
        ]
    kept = []
    for name in views:
        top, low = F.col(f"top_{name}"), F.col(f"low_{name}")
        same = (top["h1"] == -low["n1"]) & (top["h2"] == -low["n2"])
        fields = [*[top["row"][c].alias(c) for c in columns], top["h1"].alias("h1"), top["h2"].alias("h2")]
        kept.append(F.when(same, F.struct(*fields)).alias(name))
    return rows.groupBy("loan_id", "period").agg(*aggs).select("loan_id", "period", *kept)


def clean_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """loan_id, period and ``columns`` of the clean panel, straight from raw snapshot rows."""
    kept = version_views(raw, columns, {"now": F.lit(True)}).where("now is not null")
    return kept.select("loan_id", "period", *[F.col("now")[c].alias(c) for c in columns])


def ingest_loan_snapshots(spark: SparkSession, source: str, table_root: str) -> IngestResult:
    """Typed read, validation, quarantine, latest version per loan-month.

    Writes a new version of ``table_root`` holding the panel (partitioned by
    period) and the quarantine with reasons. Rerunning on the same files gives
    the same table, and a run that stops before committing leaves the
    previous version current.
    """
    raw = load_table(spark, source, schemas.LOAN_MONTHS)
    panel, quarantine = resolve_snapshots(raw)
    return _write_staged(spark, panel, quarantine, table_root, schemas.LOAN_MONTHS, ["period"])


def applicant_reason() -> Column:
    return F.when(F.col("applicant_id").isNull(), F.lit("missing applicant_id")).when(
        F.col("bad").isNull() | ~F.col("bad").isin(0, 1), F.lit("bad not 0 or 1")
    )


def resolve_applicants(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicants, quarantine): one row per applicant_id, conflicts quarantined.

    Exact copies count once; an id with differing rows is a conflict. As in
    :func:`latest_versions`, one partially aggregated group-by decides it.
    """
    checked = raw.withColumn("reason", applicant_reason())
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    cols = good.columns
    h = good.select(*[F.col(f"`{c}`") for c in cols], *_row_hash(cols))
    agg = h.groupBy("applicant_id").agg(
        F.max(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("row"),
        F.max(F.struct("h1", "h2")).alias("hi"),
        F.min(F.struct("h1", "h2")).alias("lo"),
    )
    same = F.col("hi").eqNullSafe(F.col("lo"))
    kept = agg.where(same).select("row.*").select(*cols)
    conflicts = good.join(agg.where(~same).select("applicant_id"), "applicant_id", "left_semi").select(
        *cols, F.lit("conflicting rows").alias("reason")
    )
    return kept, bad.unionByName(conflicts)


def ingest_applicants(spark: SparkSession, source: str, table_root: str) -> IngestResult:
    """Load applicants with their schema, quarantine unusable rows, write the table."""
    raw = load_table(spark, source, schemas.APPLICANTS)
    table, quarantine = resolve_applicants(raw)
    return _write_staged(spark, table, quarantine, table_root, schemas.APPLICANTS, [])


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests
# --------------------------------------------------------------------------

INGEST_LOAN_SNAPSHOTS_SQL = """
WITH good AS (
  SELECT * FROM loan_months
  WHERE loan_id IS NOT NULL AND period IS NOT NULL AND loaded_at IS NOT NULL AND day(period) = 1
    AND (bad IS NULL OR bad IN (0, 1))
    AND (score1 IS NULL OR score1 BETWEEN 0 AND 1000) AND (score2 IS NULL OR score2 BETWEEN 0 AND 1000)),
d AS (SELECT DISTINCT * FROM good),
top AS (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY loan_id, period ORDER BY loaded_at DESC, source_file DESC) = 1)
SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY loan_id, period) = 1
"""

INGEST_APPLICANTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM applicants WHERE applicant_id IS NOT NULL AND bad IN (0, 1))
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY applicant_id) = 1
"""
