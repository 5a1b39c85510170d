"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm import alignment, bpe, embeddings, html, jaccard, langid, lines, mixing, passages, quality, repeats, urls

URL_RULES = (
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of BPE tokens of every document, with digests of the ids and of the decoded text."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), "doc_id", "text", bpe.default_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    model = langid.fit(docs.where(~langid.held_out("doc_id")), "text", "lang", "doc_id")
    return langid.predict(docs.select("doc_id", "text"), model, "text").select(
        "doc_id", langid.held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that spread over many sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return lines.drop_boilerplate(docs)


def url_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block every page's URL."""
    return urls.judge(pages, "page_id", "url", URL_RULES, urls.fit(labelled))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.extract(_table(spark, data_dir, "pages"), "page_id", "url", "html")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return embeddings.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document goes into a mix that lifts the small languages."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.fit_classifier(docs, "text", "lang", "doc_id"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies match in every document, with a digest of the aligned groups."""
    aligned = alignment.aligned_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of long repeated strings takes out of every document, with a digest of the rest."""
    left = repeats.drop_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
