"""Typed loaders of the library's input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorewatch.sources import schemas
from scorewatch.sources.tables import load_table


def load_portfolio(
    spark: SparkSession, path: str, required: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """The loan panel at its declared types.

    Fails before reading rows, naming the column, when one of the report
    columns (or one of ``required``) is missing or cannot be read as its
    declared type. Nothing is filtered, trimmed or deduplicated.
    """
    need = list(dict.fromkeys([*schemas.PORTFOLIO_REQUIRED, *required]))
    return load_table(spark, path, schemas.LOAN_MONTHS, need, fmt)


def load_applicants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return load_table(spark, path, schemas.APPLICANTS, None, fmt)


def load_scenarios(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return load_table(spark, path, schemas.SCENARIOS, None, fmt)


def load_scorecard_terms(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return load_table(spark, path, schemas.SCORECARD_TERMS, None, fmt)


def load_report_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return load_table(spark, path, schemas.REPORT_REQUESTS, None, fmt)
