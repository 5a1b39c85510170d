"""URL filter: host and path rules first, then logistic regression on character n-grams.

The model is trained from a small table of labelled URLs and judges every URL
that no rule fits. Everything runs as Spark expressions and Spark's own
machine-learning stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 14
GRAM_SIZES = (3, 4)


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column) -> Column:
    """All character n-grams of the sizes; n-grams that hold a digit are left out, as numbers tell nothing."""
    sized = [
        F.when(
            F.length(text) >= n,
            F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i, n=n: F.substring(text, i, F.lit(n))),
        ).otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES
    ]
    return F.filter(F.concat(*sized), lambda g: ~g.rlike("[0-9]"))


def _features(urls: DataFrame) -> DataFrame:
    """Adds ``__grams``: n-grams of ``host`` and of ``path``, the latter marked."""
    marked = F.transform(_grams(F.col("path")), lambda g: F.concat(F.lit("/"), g))
    return urls.withColumn("__grams", F.concat(_grams(F.concat(F.lit("."), "host", F.lit("."))), marked))


def fit(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel | None:
    """Train on a small table of URLs and a label, 1 for URLs to block and 0 for others.

    Rows without a URL or a label teach nothing. Both classes get the same
    weight in total, whatever their numbers. There is no model (None) if the
    labels don't hold both.
    """
    rows = labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull()).select(
        host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.col(blocked).cast("double").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if set(sizes) != {0.0, 1.0}:
        return None
    weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values()) / 2
    hashed = HashingTF(inputCol="__grams", outputCol="__tf", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(featuresCol="__tf", weightCol="__w", probabilityCol="__p", regParam=0.01, maxIter=50)
    model = model.setRawPredictionCol("__raw").setPredictionCol("__predicted")
    return PipelineModel([hashed, model.fit(hashed.transform(_features(rows).withColumn("__w", weight)))])


def judge(pages: DataFrame, key: str, url: str, rules: tuple[Rule, ...], model: PipelineModel | None) -> DataFrame:
    """``key``, host, path, rule, block_probability and verdict for every row.

    The longest rule that fits decides and is named in ``rule``; without one,
    ``rule`` is null and the model decides; without a model, such a URL is
    allowed and its block_probability null. A null URL, or one without
    ``://``, has an empty host and path, which no rule fits. Repeated rows get
    the same verdict, other columns of ``pages`` are left out.
    """
    parts = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        name = F.when(fits, F.lit(r.host + r.path)).otherwise(name)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    parts = parts.withColumns({"rule": name, "__rule_verdict": verdict})
    if model is None:
        p = F.lit(None).cast("double")
    else:
        parts, p = model.transform(_features(parts)), vector_to_array("__p")[1]
    return parts.select(
        F.col(key),
        "host",
        "path",
        "rule",
        p.alias("block_probability"),
        F.coalesce("__rule_verdict", F.when(p >= 0.5, "block").otherwise("allow")).alias("verdict"),
    )
