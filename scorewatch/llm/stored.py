"""Intermediate tables in the shared checkpoint folder, and lookups of their keys."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.session import checkpoint_root

FILTER_BITS = 1 << 25  # of the filter that stands for a list of keys


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet and reads it back: computed once, in columns, and safe from lost executors."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_keys(rows: DataFrame, keys: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` columns are surely not in ``keys``, and all others: those that are in it and maybe a few more.

    The keys go to the rows as a bit filter of bounded size, so no row is
    shuffled, however long the list is. Keys with nulls are in no list.
    """
    whole = reduce(Column.__and__, (F.col(c).isNotNull() for c in key))
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bits = keys.where(whole).select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit"))
    words = F.broadcast(bits.groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    found = rows.join(words, F.when(whole, word) == F.col("__word"), "left")
    held = F.coalesce(F.call_function("bit_get", "__bits", bit) == 1, F.lit(False))
    return found.where(~held).select(rows.columns), found.where(held).select(rows.columns)
