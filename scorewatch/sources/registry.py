"""The scorecard registry: terms, breaks and baselines stored as tables.

A registry folder holds one Parquet table for each part (``terms``,
``breaks``, ``score_baseline``, ``variable_baseline``), so later runs reuse
fitted cards and their development baselines without refitting. All parts are
saved together: readers never meet the terms of one run and the breaks of
another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scorewatch.sources import schemas
from scorewatch.sources.tables import _fs, replace_folder, write_folder

PART_SCHEMAS = {
    "terms": schemas.SCORECARD_TERMS,
    "breaks": "model string, position int, brk double",
    "score_baseline": "model string, score_bin int, n_dev bigint, p_dev double",
    "variable_baseline": "model string, variable string, value string, n_dev bigint, p_dev double",
}


def save(parts: Mapping[str, DataFrame], root: str) -> str | None:
    """Replace the registry at ``root`` by the given parts.

    Parts that aren't given are absent afterwards. Returns where the earlier
    registry was moved to, if there was one.
    """
    unknown = set(parts) - set(PART_SCHEMAS)
    if unknown or not parts:
        raise ValueError(f"registry parts are {', '.join(PART_SCHEMAS)}; got {', '.join(sorted(unknown)) or 'none'}")

    def write(folder: str) -> None:
        for name, df in parts.items():
            write_folder(df, f"{folder}/{name}")

    return replace_folder(next(iter(parts.values())).sparkSession, root, write)


def load_part(spark: SparkSession, root: str, part: str) -> DataFrame:
    """A part of the registry at its declared schema; empty when it was not saved."""
    schema, path = PART_SCHEMAS[part], f"{root.rstrip('/')}/{part}"
    fs, p = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def scorecard_roundtrip(spark: SparkSession, terms: DataFrame, root: str) -> DataFrame:
    """Save the terms as a registry and read them back (types and bits preserved)."""
    save({"terms": terms.select(*schemas.SCORECARD_TERMS.fieldNames())}, root)
    return load_part(spark, root, "terms")
