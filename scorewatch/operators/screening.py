"""How well single columns separate bad from good loans.

Every column is first counted by value and class. A continuous column has
nearly as many values as rows, so its running counts never pass through one
task: the values are sorted into ranges, each range is summed up, and the few
sums before a range are added to the running counts within it. Quartiles, KS
and AUC are exact and come from the same running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewatch.functions.expressions import as_text, is_binary_target

TEXT_COLUMNS = ("sex", "marital_status", "flag_res_phone", "profession_code")
NUMBER_COLUMNS = ("quant_add_cards", "age", "months_in_residence", "months_in_the_job", "balance", "lgd")
BINNED_COLUMNS = NUMBER_COLUMNS[1:]  # their groups are quartile bins, not values


def running_counts(counts: DataFrame, by: str, value: str, columns: Sequence[str]) -> DataFrame:
    """``counts`` with inclusive running sums cum_<column> in order of ``value`` within each ``by``."""
    ranged = counts.repartitionByRange(by, value).withColumn("__range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("__range", by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("__range", by).agg(*[F.sum(c).alias(c) for c in columns])
    before = sums.select("__range", by, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__before_{c}") for c in columns])
    out = ranged.select("*", *[F.sum(c).over(within).alias(f"__in_{c}") for c in columns]).join(before, ["__range", by])
    return out.select(*counts.columns, *[(F.col(f"__before_{c}") + F.col(f"__in_{c}")).alias(f"cum_{c}") for c in columns])


def _separation(running: DataFrame) -> DataFrame:
    """variable, ks, auc, and the breaks of quartile bins, from running counts of values."""
    exact = "decimal(38,0)"
    totals = running.groupBy("variable").agg(F.sum("b").alias("all_b"), F.sum("g").alias("all_g"))
    r = running.join(totals, "variable")
    b, g, cb, cg, B, G = (F.col(c).cast(exact) for c in ("b", "g", "cum_b", "cum_g", "all_b", "all_g"))
    # The value at a position of the sorted rows, counted from 0; quartiles lie between two neighbours.
    end = F.col("cum_b") + F.col("cum_g")
    begin = end - F.col("b") - F.col("g")
    place = lambda k: F.lit(k) * (F.col("all_b") + F.col("all_g") - 1) / F.lit(4.0)
    at = lambda p: F.max(F.when((begin <= p) & (p < end), F.col("number")))
    aggs = [F.max(F.abs(cb * G - cg * B)).alias("ks"), F.sum(b * (F.lit(2).cast(exact) * cg - g)).alias("auc")]
    aggs += [F.first("all_b").alias("all_b"), F.first("all_g").alias("all_g"), F.min("number").alias("low"), F.max("number").alias("high")]
    for k in (1, 2, 3):
        aggs += [at(F.floor(place(k))).alias(f"floor_{k}"), at(F.ceil(place(k))).alias(f"ceil_{k}"), F.first(place(k) % 1).alias(f"part_{k}")]
    found = r.groupBy("variable").agg(*aggs)
    quartiles = [F.col(f"floor_{k}") + (F.col(f"ceil_{k}") - F.col(f"floor_{k}")) * F.col(f"part_{k}") for k in (1, 2, 3)]
    breaks = F.array_distinct(F.transform(F.array("low", *quartiles, "high"), lambda x: F.bround(x, 6)))
    product = F.col("all_b").cast("double") * F.col("all_g").cast("double")
    return found.select(
        "variable",
        F.try_divide(F.col("ks").cast("double"), product).alias("ks"),
        F.try_divide(F.col("auc").cast("double"), F.lit(2.0) * product).alias("auc"),
        F.slice(breaks, 2, F.greatest(F.size(breaks) - 2, F.lit(0))).alias("inner"),
    )


def screen_predictors(panel: DataFrame) -> DataFrame:
    """variable, n_missing, iv, ks, auc of each candidate column over rows with a known outcome.

    The information value compares the shares of bad and good rows in each
    group: values as stored, quartile bins of numbers with many values, and
    missing values. A group that lacks a class counts half a row of it. KS and
    AUC take a numeric column itself as the score. All three are null when
    there is only one class.
    """
    rows = panel.where(is_binary_target("bad"))
    text = lambda c: F.struct(F.lit(c).alias("variable"), as_text(c).alias("text"), F.lit(None).cast("double").alias("number"))
    number = lambda c: F.struct(F.lit(c).alias("variable"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"))
    stacked = rows.select("bad", F.inline(F.array(*map(text, TEXT_COLUMNS), *map(number, NUMBER_COLUMNS))))
    counts = stacked.groupBy("variable", "text", "number").agg(
        F.sum("bad").cast("long").alias("b"), F.sum(1 - F.col("bad")).cast("long").alias("g")
    ).checkpoint()
    numbers = _separation(running_counts(counts.where("number is not null").drop("text"), "variable", "number", ["b", "g"]))

    binned = F.col("variable").isin(*BINNED_COLUMNS)
    bin_ = F.size(F.filter("inner", lambda x: x < F.col("number")))
    missing = F.col("text").isNull() & F.col("number").isNull()
    group = F.when(binned & ~missing, bin_.cast("double")).otherwise(F.col("number"))
    groups = counts.join(F.broadcast(numbers), "variable", "left").groupBy("variable", "text", group.alias("bin")).agg(
        F.sum("b").alias("b"), F.sum("g").alias("g"), F.first("ks").alias("ks"), F.first("auc").alias("auc")
    )
    totals = groups.groupBy("variable").agg(F.sum("b").alias("all_b"), F.sum("g").alias("all_g"))
    share = lambda n, total: F.try_divide(F.greatest(F.col(n).cast("double"), F.lit(0.5)), F.col(total).cast("double"))
    b, g = share("b", "all_b"), share("g", "all_g")
    both = (F.first("all_b") > 0) & (F.first("all_g") > 0)
    found = groups.join(F.broadcast(totals), "variable").groupBy("variable").agg(
        F.coalesce(F.sum(F.when(F.col("text").isNull() & F.col("bin").isNull(), F.col("b") + F.col("g"))), F.lit(0)).alias("n_missing"),
        F.when(both, F.sum((b - g) * F.ln(b / g))).alias("iv"),
        F.when(both, F.first("ks")).alias("ks"),
        F.when(both, F.first("auc")).alias("auc"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in TEXT_COLUMNS + NUMBER_COLUMNS], "variable string")
    return names.join(found, "variable", "left").withColumn("n_missing", F.coalesce("n_missing", F.lit(0)))
