"""Export a report or the panel as parquet, csv or json, and read it back.

The options make text files round-trip exactly: white space is kept, quotes
are escaped by doubling, multi-line text is allowed, a null is an empty field
while an empty string is a quoted empty field, and timestamps keep their
microseconds. An export replaces the whole content of its folder; readers see
either the previous export or the complete new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewatch.sources.tables import read_version, replace_folder, write_folder

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TS,
        "dateFormat": "yyyy-MM-dd",
        "nullValue": "",
        "emptyValue": '""',
        "encoding": "UTF-8",
    },
    "json": {"timestampFormat": _TS, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "ignoreNullFields": "true"},
}

READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TS,
        "dateFormat": "yyyy-MM-dd",
        # An unquoted empty field is null and a quoted one an empty string;
        # the null marker is a string that no text contains.
        "nullValue": "\u0000null\u0000",
        "emptyValue": "",
        "mode": "FAILFAST",
        "encoding": "UTF-8",
    },
    "json": {"timestampFormat": _TS, "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST", "encoding": "UTF-8"},
}


def export_report(
    df: DataFrame,
    folder: str,
    fmt: str = "parquet",
    partition_by: str | None = "period",
) -> DataFrame:
    """Write ``df`` to ``folder`` in place of what was there; return the rows read back.

    Partitioned by ``partition_by`` when the column is present. The rows read
    back have the input's column names and types. ``df`` may itself come from
    ``folder``. Earlier content is moved to a folder beside it.
    """
    if fmt not in WRITE_OPTIONS:
        raise ValueError(f"unsupported format '{fmt}'; use parquet, csv or json")
    parts = [partition_by] if partition_by and partition_by in df.columns else []
    spark = df.sparkSession
    replace_folder(spark, folder, lambda path: write_folder(df, path, parts, fmt, WRITE_OPTIONS[fmt]))
    return read_version(spark, folder, df.schema, fmt, READ_OPTIONS[fmt])
