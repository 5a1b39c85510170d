"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per line counts the distinct sites that carry it. The
sketches merge in the shuffle, so a line on a billion pages of one site costs
one small sketch per task. Lines whose estimate lies near the threshold are
counted exactly before any line is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
MARGIN = 0.2  # estimates this near to the threshold are counted exactly; the sketch's error is about 0.01
PRECISION = 12


def _line_key(line: Column) -> list[Column]:
    trimmed = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return [F.xxhash64(trimmed).alias("h"), F.hash(trimmed).alias("g")]


def _lines(docs: DataFrame, key: str, text: str, site: str) -> DataFrame:
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("doc"),
        F.xxhash64(text).alias("body"),
        F.col(site).cast("string").alias("site"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
    )
    rows = rows.where(F.length(F.btrim("line", F.lit(" \t\r\x0b\x0c"))) > 0)
    return rows.select("doc", "body", "site", "pos", *_line_key(F.col("line")))


def boilerplate(docs: DataFrame, key: str, text: str, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` sites or more, with the smallest key that holds each."""
    lines = _lines(docs, key, text, site)
    spread = lines.groupBy("h", "g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(PRECISION))).alias("sites"), F.min("doc").alias("first_doc")
    )
    wide = spread.where(F.col("sites") >= (1 - MARGIN) * min_sites)
    wide = wide.checkpoint()
    near = wide.where(F.col("sites") <= (1 + MARGIN) * min_sites)
    exact = (
        lines.join(near.select("h", "g"), ["h", "g"], "left_semi")
        .where(F.col("site").isNotNull())
        .groupBy("h", "g", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("h", "g")
        .count()
        .where(F.col("count") >= min_sites)
    )
    sure = wide.where(F.col("sites") > (1 + MARGIN) * min_sites)
    return sure.select("h", "g", "first_doc").unionByName(
        near.join(exact, ["h", "g"], "left_semi").select("h", "g", "first_doc")
    )


def drop_boilerplate(
    docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Take lines on ``min_sites`` or more distinct sites out of every text but the first that holds them.

    The text with the smallest key keeps the line, so nothing is lost from the
    corpus. Lines are compared without white space at their ends; empty lines
    and the order of the others stay. All columns stay, ``n_lines_removed``
    (long) is added or replaced. A null text stays null; a null site counts as
    no site; rows with equal key and text are treated alike.
    """
    marked = boilerplate(docs, key, text, site, min_sites)
    gone = (
        _lines(docs, key, text, site)
        .join(marked, ["h", "g"])
        .where(~F.col("doc").eqNullSafe(F.col("first_doc")))
        .groupBy("doc", "body")
        .agg(F.collect_set("pos").alias("gone"))
    )
    out = docs.drop("n_lines_removed").alias("d")
    same = F.col(f"d.{key}").eqNullSafe(F.col("r.doc")) & (F.xxhash64(f"d.{text}") == F.col("r.body"))
    lines = F.split(f"d.{text}", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("r.gone"))
    kept = F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))[0]
    columns = [F.col(f"d.`{c}`") for c in out.columns if c != text]
    cleaned = F.when(F.col("r.gone").isNull(), F.col(f"d.{text}")).otherwise(kept).alias(text)
    removed = F.coalesce(F.size("r.gone").cast("long"), F.lit(0).cast("long"))
    removed = F.when(F.col("r.gone").isNull(), 0).otherwise(removed).cast("long").alias("n_lines_removed")
    joined = out.join(gone.alias("r"), same, "left").select(*columns, cleaned, removed)
    return joined.select(*(F.col(f"`{c}`") for c in out.columns), "n_lines_removed")
