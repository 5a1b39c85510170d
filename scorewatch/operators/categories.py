"""One spelling for each category: 'CARD ' and 'Card' become 'card'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.expressions import col_

CATEGORY_COLUMNS = ("product", "sex", "marital_status", "flag_res_phone", "profession_code")
# Renamed spellings up to this many bytes of text are sent to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024
# White space of any script, and the four separator control characters.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def folded(c: str | Column) -> Column:
    """Text without outer white space and in lower case: equal for variants of one value."""
    return F.lower(F.regexp_replace(col_(c), rf"^{_SPACE}++|{_SPACE}++\z", ""))


def renamed_spellings(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """variable, value, spelling: every stored value whose commonest variant is another one.

    Equally common variants give way to the smallest in byte order.
    """
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in columns])))
    values = stacked.where("value is not null").groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("folded", folded("value"))
    chosen = values.groupBy("variable", "folded").agg(F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"].alias("spelling"))
    return values.join(chosen, ["variable", "folded"]).where("value != spelling").select("variable", "value", "spelling")


def harmonise_categories(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``df`` with every value of ``columns`` in the commonest spelling among its variants.

    Nulls and all other columns stay as they are, and a column without
    variants costs nothing. Applied to its own result it changes nothing.
    """
    names = renamed_spellings(df, columns).checkpoint()
    text = F.octet_length("value") + F.octet_length("spelling")
    sizes = {r["variable"]: r["bytes"] for r in names.groupBy("variable").agg(F.sum(text).alias("bytes")).collect()}
    out = df
    for c, size in sizes.items():
        other = names.where(F.col("variable") == c).select(F.col("value").alias(c), F.col("spelling").alias("__spelling"))
        out = out.join(F.broadcast(other) if size <= BROADCAST_BYTES else other, c, "left")
        out = out.withColumn(c, F.coalesce("__spelling", c)).drop("__spelling")
    return out.select(*df.columns)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for tests
# --------------------------------------------------------------------------


def _spelling_sql(c: str) -> str:
    space = r"[\s\v\p{Z}\x{85}\x{1C}-\x{1F}]"
    return f"""s_{c} AS (
  SELECT {c} AS value, first_value({c}) OVER (
    PARTITION BY lower(regexp_replace({c}, '^{space}+|{space}+$', '', 'g')) ORDER BY count(*) DESC, {c}) AS spelling
  FROM loan_months WHERE {c} IS NOT NULL GROUP BY {c})"""


HARMONISE_CATEGORIES_SQL = (
    f"WITH {', '.join(map(_spelling_sql, CATEGORY_COLUMNS))} SELECT loan_months.* REPLACE ("
    + ", ".join(f"s_{c}.spelling AS {c}" for c in CATEGORY_COLUMNS)
    + ") FROM loan_months "
    + " ".join(f"LEFT JOIN s_{c} ON loan_months.{c} = s_{c}.value" for c in CATEGORY_COLUMNS)
)
