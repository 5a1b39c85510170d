"""Mixing documents to target weights of domains, with soft membership.

A classifier trained on labelled texts gives every document its posterior for
each domain; long texts of several domains belong to each in part. Projected
gradient steps then fit a rate for every document, at least 0, so that the
expected tokens of the domains match the targets while rates stay near 1.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm import grams, langid

BUCKETS = 1 << 16
CHUNK = 256  # n-grams that are given to domains together
SHARPNESS = 0.1  # of a chunk's log-likelihood; its n-grams overlap and so tell less than they would alone
STEPS = 25
TEMPER = 0.7
MARGIN = 1.02  # tokens above what the largest domain needs to stay whole


def _buckets(gram: np.ndarray) -> np.ndarray:
    return (grams.mix(gram.astype(np.uint64)) >> np.uint64(48)).astype(np.int64)


def fit_classifier(labelled: DataFrame, text: str, domain: str, key: str) -> tuple[list[str], np.ndarray]:
    """Domains and their log-probabilities of hashed n-grams, from about ``langid.LANGUAGE_ROWS`` rows of each at most."""
    rows = langid.sample(labelled, text, domain, key).select(F.col(domain).cast("string"), F.col(text))

    def count(batches):
        for b in batches:
            names = b.column(0).dictionary_encode()
            code = names.indices.to_numpy()
            total = np.zeros((len(names.dictionary), BUCKETS), np.int64)
            for first, part in grams.runs(b.column(1)):
                gram, row = langid.text_grams(part)
                flat = code[row + first] * BUCKETS + _buckets(gram)
                total += np.bincount(flat, minlength=total.size).reshape(total.shape)
            i, bucket = np.nonzero(total)
            columns = [names.dictionary.take(pa.array(i)), pa.array(bucket), pa.array(total[i, bucket])]
            yield pa.RecordBatch.from_arrays(columns, names=["domain", "bucket", "n"])

    counts = rows.mapInArrow(count, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    domains = sorted(found["domain"].unique())
    weights = np.full((BUCKETS, len(domains)), 0.5)
    if domains:
        weights[found["bucket"], np.searchsorted(domains, found["domain"])] += found["n"]
    return domains, np.log(weights / weights.sum(0)).astype(np.float32)


def memberships(docs: DataFrame, key: str, text: str, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``key``, n_tokens (words) and membership (a share for each domain, 1 in total) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(key).withColumns({"n_tokens": F.lit(0).cast("long"), "membership": F.array(F.lit(0.0))}).schema

    def work(batches):
        domains, weights = shared.value
        for b in batches:
            for first, part in grams.runs(b.column(1)):
                p = _posteriors(part, weights)
                lists = pa.ListArray.from_arrays(
                    pa.array((np.arange(len(part) + 1) * len(domains)).astype(np.int32)), pa.array(p.reshape(-1))
                )
                columns = [b.column(0).slice(first, len(part)), pa.array(grams.word_counts(part)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(work, schema)


def _posteriors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    gram, row = langid.text_grams(texts)
    out = np.zeros((len(texts), weights.shape[1]))
    if len(gram) and weights.shape[1]:
        at = np.arange(len(row)) - np.searchsorted(row, row)
        heads = np.flatnonzero(at % CHUNK == 0)
        score = np.add.reduceat(weights[_buckets(gram)], heads, axis=0) * SHARPNESS
        p = np.exp(score - score.max(1, keepdims=True))
        p *= (np.diff(np.append(heads, len(row))) / p.sum(1))[:, None]
        for k in range(out.shape[1]):
            out[:, k] = np.bincount(row[heads], p[:, k], len(texts))
    total = out.sum(1, keepdims=True)
    return np.where(total > 0, out / np.where(total > 0, total, 1), 1 / max(out.shape[1], 1))


def _rate(pull: np.ndarray) -> Column:
    """The document's rate after all steps so far: 1 moved along its memberships, at least 0."""
    move = sum((F.get("membership", F.lit(k)) * float(v) for k, v in enumerate(pull)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 + move)


def fit_rates(members: DataFrame, weights: dict[int, float] | None = None) -> np.ndarray:
    """Projected-gradient least squares on the domains' expected tokens; returns the pull of each domain.

    Each step is one aggregation over all documents; the driver sees only the
    sums for pairs of domains. Without ``weights`` the targets are the
    domains' shares to the power ``TEMPER``, which lifts the small ones. The
    total is such that no domain has to shrink.
    """
    first = members.select(F.size("membership").alias("k")).first()
    size = first["k"] if first else 0
    part = lambda k: F.get("membership", F.lit(k))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    pull, targets = np.zeros(size), None
    for _ in range(STEPS if size else 0):
        rate, n = _rate(pull), F.col("n_tokens")
        sums = members.agg(
            *(F.sum(n * rate * part(i)).alias(f"t{i}") for i in range(size)),
            *(F.sum(F.when(rate > 0, n * part(i) * part(j))).alias(f"g{i}_{j}") for i, j in pairs),
        ).first()
        have = np.array([sums[f"t{i}"] or 0.0 for i in range(size)])
        if have.sum() == 0:
            break
        if targets is None:
            share = np.array([weights.get(i, 0.0) for i in range(size)]) if weights else (have / have.sum()) ** TEMPER
            share = share / share.sum()
            targets = share * MARGIN * max(h / s for h, s in zip(have, share, strict=True) if s > 0)
        gap = targets - have
        if np.abs(gap).max() < 1e-6 * targets.sum():
            break
        gram = np.zeros((size, size))
        for i, j in pairs:
            gram[i, j] = gram[j, i] = sums[f"g{i}_{j}"] or 0.0
        # The gradient step, scaled by the curvature of the documents that aren't held at 0.
        pull = pull + np.linalg.lstsq(gram, gap, rcond=1e-9)[0]
    return pull


def mix(
    docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id", text: str = "text", weights: dict[str, float] | None = None
) -> DataFrame:
    """``key``, n_tokens, membership, rate and copies of every row.

    ``copies`` is how often the document goes into the mix: the whole part of
    its rate, and once more with the chance of the rest, drawn from the hash
    of its key. A null or empty text has no tokens and belongs to all domains
    alike. Without labelled rows there are no domains, and every document goes
    in once. ``weights`` gives the domains' target shares by name; domains left
    out get 0. Repeated rows are treated alike; other columns are left out.
    """
    members = memberships(docs, key, text, model).checkpoint()
    pull = fit_rates(members, weights and {i: weights.get(d, 0.0) for i, d in enumerate(model[0])})
    luck = F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    rate = _rate(pull)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + luck).cast("int"))
