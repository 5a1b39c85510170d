"""Typed loads and versioned table folders.

Loads check the stored schema (read from file footers, no data scan) against a
declared schema and fail early, naming the column, before any rows are read.

Written tables are *versioned folders*: every write goes to a new sub-folder
``v=<utc stamp>-<id>`` under the table root, and the table's current content is
the newest version whose write committed (Spark's ``_SUCCESS`` marker). A
rerun therefore replaces what readers see without deleting earlier output, a
job that stops half-way leaves the previous version current, and readers never
see a partial write. Old versions can be removed by the table's owner.

Exports and the scorecard registry are *plain folders*, for readers who know
nothing of versions; :func:`replace_folder` swaps them in whole.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """A required column is missing or has a type that cannot be read."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(stored, _INTEGRAL):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(
        stored, (T.ByteType, T.ShortType, T.IntegerType)
    ):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(
        stored, (T.FloatType, T.DoubleType) + _INTEGRAL
    ):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(
        stored, (T.TimestampType, T.TimestampNTZType)
    ):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return False


def check_schema(
    stored: T.StructType, declared: T.StructType, required: Iterable[str]
) -> None:
    """Raise SchemaError naming the first required column that is absent or mistyped."""
    by_name = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name in required:
        if name not in by_name:
            raise SchemaError(f"required column '{name}' is missing")
        if name in want and not _compatible(by_name[name], want[name]):
            raise SchemaError(
                f"column '{name}' is stored as {by_name[name].simpleString()} "
                f"and cannot be read as {want[name].simpleString()}"
            )


def load_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table with its declared schema after checking the stored one.

    ``required`` defaults to every declared column. Optional declared columns
    that are absent come back as nulls; present ones are cast to their
    declared type (only widening casts pass the check). Parquet and ORC are
    checked from their footers; csv and json are read at the declared schema.
    """
    required = list(schema.fieldNames() if required is None else required)
    if fmt in ("csv", "json"):
        # Text formats carry no types: read at the declared schema. A csv
        # header that does not name the declared columns fails the read.
        reader = spark.read.format(fmt).schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true").option("enforceSchema", "false")
        return reader.load(path)
    raw = spark.read.format(fmt).load(path)
    check_schema(raw.schema, schema, required)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            stored = raw.schema[f.name].dataType
            if not _compatible(stored, f.dataType):
                raise SchemaError(
                    f"column '{f.name}' is stored as {stored.simpleString()} "
                    f"and cannot be read as {f.dataType.simpleString()}"
                )
            c = F.col(f.name)
            cols.append((c if stored == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


# --------------------------------------------------------------------------
# Versioned table folders
# --------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def new_version_path(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a table folder, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v=")):
            continue
        if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        if best is None or name > best:
            best = name
    return f"{root.rstrip('/')}/{best}" if best else None


def write_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Write ``df`` to a folder that doesn't exist yet."""
    if partition_by:
        # One shuffle by the partition columns so each folder gets few files;
        # adaptive execution splits a large folder over several tasks.
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode("errorifexists")
    if options:
        w = w.options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = new_version_path(root)
    write_folder(df, path, partition_by)
    return path


def read_version(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one version folder; partition columns come back in schema order."""
    r = spark.read.format(fmt).option("basePath", path)
    if options:
        r = r.options(**options)
    if schema is not None:
        r = r.schema(schema)
    df = r.load(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_current(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Current content of a versioned table; empty with ``schema`` if none."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, path, schema, fmt, options)


# --------------------------------------------------------------------------
# Plain folders that a write replaces as a whole
# --------------------------------------------------------------------------


def replace_folder(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str | None:
    """Let ``write`` fill a new folder, then put it in the place of ``folder``.

    Readers of ``folder`` see its earlier content or the complete new one,
    never a part or a mix. The earlier content is moved aside, not removed;
    its new path is returned (None if there was none), and its owner decides
    when it goes. A run that stops before the end leaves ``folder`` as it was.
    """
    folder = folder.rstrip("/")
    mark = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    fresh, aside = f"{folder}.new-{mark}", f"{folder}.until-{mark}"
    write(fresh)
    fs, target = _fs(spark, folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    had = fs.exists(target)
    if had and not fs.rename(target, path(aside)):
        raise OSError(f"cannot move the earlier content of {folder} aside")
    if not fs.rename(path(fresh), target):
        if had:
            fs.rename(path(aside), target)
        raise OSError(f"cannot move {fresh} to {folder}")
    return aside if had else None
