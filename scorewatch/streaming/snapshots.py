"""Streaming ingestion of loan snapshot files into the clean panel.

Arriving files are read with Structured Streaming. Every micro-batch is
validated and then merged into the panel table by (loan_id, period): a later
version replaces an earlier one, an earlier-loaded row that arrives later
changes nothing, and tied versions that differ are a conflict, exactly as in
the batch ingest.

The valid rows of a batch are written once, by month, and become part of the
table as they are. Only loan-months delivered more than once need settling:
their current version, or all that tie for it, is written to a folder of its
own and replaces every earlier row of theirs. A batch then lists the folders of
every month. That list commits the batch as a whole, so readers never see half
of it, and a batch replayed after a failure finds itself listed. A month in
many folders is written anew as one.

Below the table's folder lie ``deliveries`` (all valid rows as delivered),
``panel`` (settled loan-months and months written anew), ``current`` (the
lists) and ``rejected`` (bad rows with their reason). The quarantine is read
from the deliveries and the rejected rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewatch.llm.stored import split_by_keys, stored
from scorewatch.sources import schemas
from scorewatch.sources.ingest import latest_versions, snapshot_reason
from scorewatch.sources.tables import write_folder
from scorewatch.streaming import batches

CLEAN, CONFLICT = "clean", "conflict"
KEY = ("loan_id", "period")
FOLDERS = 24  # of a month, above which it is written anew
_STATUS = T.StructField("status", T.StringType())
_REASON = T.StructField("reason", T.StringType())
_BATCH = T.StructField("batch", T.StringType())


class Month(NamedTuple):
    """Folders of a month: its rows, and the settled loan-months that replace some of them."""

    rows: list[str]
    settled: list[str]


def _read(spark: SparkSession, root: str, folders: list[str], *more: T.StructField) -> DataFrame:
    """Loan-months, and ``more`` columns, of some folders below ``root``."""
    schema = T.StructType([*schemas.LOAN_MONTHS.fields, *more])
    if not folders:
        return spark.createDataFrame([], schema)
    found = schema if _BATCH in more else T.StructType([*schema.fields, _BATCH])
    return spark.read.schema(found).option("basePath", root).parquet(*folders).select(*schema.fieldNames())


def _append(rows: DataFrame, root: str, batch_id: int, partition_by=()) -> str:
    """Writes a batch's rows unless an earlier attempt did; returns their folder."""
    spark = rows.sparkSession
    folder = batches.folder_of(spark, root, batch_id)
    if folder is None:
        folder = batches.new_folder(root, batch_id)
        write_folder(rows, folder, partition_by)
    return folder


def _months(spark: SparkSession, table_root: str) -> tuple[int, dict[str, Month]]:
    """The last batch merged into the table, and the folders of each month."""
    last, folder = batches.newest(spark, f"{table_root}/current")
    listed = [] if folder is None else spark.read.parquet(folder).collect()
    return last, {r.period: Month(list(r.rows), list(r.settled)) for r in listed}


def _delivered_and_rewritten(spark: SparkSession, table_root: str, months: list[Month]) -> DataFrame:
    """Rows of the months before settled loan-months replace some."""
    folders = [f for m in months for f in m.rows]
    parts = (f"{table_root}/{name}" for name in ("deliveries", "panel"))
    both = [_read(spark, root, [f for f in folders if f.startswith(f"{root}/")], _STATUS) for root in parts]
    return both[0].unionByName(both[1]).withColumn("status", F.coalesce("status", F.lit(CLEAN)))


def _content(spark: SparkSession, table_root: str, months: list[Month]) -> DataFrame:
    """Current rows of the months: of each loan-month the latest version, or all that tie for it."""
    rows = _delivered_and_rewritten(spark, table_root, months)
    folders = [f for m in months for f in m.settled]
    if not folders:
        return rows
    settled = _read(spark, f"{table_root}/panel", folders, _STATUS, _BATCH)
    newest = settled.groupBy(*KEY).agg(F.max("batch").alias("batch"))
    single, some = split_by_keys(rows, newest, *KEY)
    kept = single.unionByName(some.join(newest, list(KEY), "left_anti"))
    return kept.unionByName(settled.join(newest, [*KEY, "batch"], "left_semi").select(*rows.columns))


def _settle(held: DataFrame, new: DataFrame, again: DataFrame) -> DataFrame:
    """The current version, or all that tie for it, of the loan-months listed in ``again``."""
    _, some = split_by_keys(held.unionByName(new), again, *KEY)
    kept, conflicts = latest_versions(some.join(again, list(KEY), "left_semi"))
    conflicts = conflicts.drop("reason").distinct().withColumn("status", F.lit(CONFLICT))
    return kept.withColumn("status", F.lit(CLEAN)).unionByName(conflicts)


def _merge(spark: SparkSession, table_root: str, delivered: str, batch_id: int) -> None:
    """Merges a batch's valid rows, which lie in the folder ``delivered``, into the months they belong to."""
    last, months = _months(spark, table_root)
    if batch_id <= last:
        return
    new = _read(spark, f"{table_root}/deliveries", [delivered])
    touched = [str(r.period) for r in new.select("period").distinct().collect()]
    known = [months[m] for m in touched if m in months]
    keys = _delivered_and_rewritten(spark, table_root, known).select(*KEY, F.lit(False).alias("new"))
    keys = keys.unionByName(new.select(*KEY, F.lit(True).alias("new"))).groupBy(*KEY)
    again = stored(keys.agg(F.count("*").alias("n"), F.max("new").alias("new")).where("new and n > 1").select(*KEY))
    settled = [str(r.period) for r in again.select("period").distinct().collect()]
    for m in touched:
        before = months.get(m, Month([], []))
        months[m] = before._replace(rows=[*before.rows, f"{delivered}/period={m}"])
    if settled:
        folder = batches.new_folder(f"{table_root}/panel", batch_id)
        held = _content(spark, table_root, known).drop("status")
        write_folder(_settle(held, new, again), folder, ["period"])
        for m in settled:
            months[m] = months[m]._replace(settled=[*months[m].settled, f"{folder}/period={m}"])
    many = [m for m in touched if len(months[m].rows) + len(months[m].settled) > FOLDERS]
    if many:
        folder = batches.new_folder(f"{table_root}/panel", batch_id)
        write_folder(_content(spark, table_root, [months[m] for m in many]), folder, ["period"])
        months |= {m: Month([f"{folder}/period={m}"], []) for m in many}
    listed = [(m, *months[m]) for m in sorted(months)]
    listed = spark.createDataFrame(listed, "period string, rows array<string>, settled array<string>")
    write_folder(listed.coalesce(1), batches.new_folder(f"{table_root}/current", batch_id))


def _current(spark: SparkSession, table_root: str) -> DataFrame:
    table_root = table_root.rstrip("/")
    return _content(spark, table_root, list(_months(spark, table_root)[1].values()))


def read_panel(spark: SparkSession, table_root: str) -> DataFrame:
    """The current clean panel: one row per (loan_id, period)."""
    return _current(spark, table_root).where(F.col("status") == CLEAN).drop("status")


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Rejected rows and all delivered rows of conflicting loan-months, each with its reason."""
    table_root = table_root.rstrip("/")
    rejected, deliveries = f"{table_root}/rejected", f"{table_root}/deliveries"
    bad = _read(spark, rejected, batches.committed(spark, rejected), _REASON)
    tied = _current(spark, table_root).where(F.col("status") == CONFLICT).select("loan_id", "period")
    rows = _read(spark, deliveries, batches.committed(spark, deliveries)).join(tied, ["loan_id", "period"], "left_semi")
    return bad.unionByName(rows.withColumn("reason", F.lit("conflicting versions")))


def stream_loan_snapshots(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the snapshot stream from ``landing`` into ``table_root``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up files as they arrive.
    """
    reader = spark.readStream.schema(schemas.LOAN_MONTHS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.load(landing)
    table_root = table_root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", snapshot_reason(batch))
        _append(checked.where(F.col("reason").isNotNull()), f"{table_root}/rejected", batch_id)
        good = checked.where(F.col("reason").isNull()).drop("reason")
        delivered = _append(good, f"{table_root}/deliveries", batch_id, ["period"])
        _merge(batch.sparkSession, table_root, delivered, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
