"""Column expressions shared by the operators.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def col_(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals.

    ``rint`` rounds half to even on the double itself, which is what the
    monitoring reports need; Spark's ``round`` rounds half up. Adding 0.0
    turns a negative zero into zero, so no label shows "-0".
    """
    x = col_(c).cast("double")
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_exact_ratio(total: str | Column, divisor: int, digits: int) -> Column:
    """Round ``total / divisor`` half to even, exactly, for a whole-number total.

    The total (a sum of whole currency units) is taken as a decimal so that a
    value lying exactly on a half is rounded to even rather than wherever the
    binary double happens to fall.
    """
    t = col_(total).cast("decimal(38,0)")
    q = t / F.lit(divisor).cast("decimal(38,0)")
    return F.bround(q, digits).cast("double")


def keyed_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform number in (0, 1) determined by a seed, a purpose and row keys.

    The value depends only on its inputs, never on partitioning or row order,
    so a sampling step gives the same result on every run and cluster size.
    Different purposes (drawing, flipping, shuffling) give independent streams.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col_(k) for k in keys])
    bits = F.shiftrightunsigned(h, 11)  # 53 uniform bits, non-negative
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def period_ms(c: str | Column = "period") -> Column:
    """Midnight UTC of a date in milliseconds since 1970-01-01."""
    return F.unix_date(col_(c)).cast("long") * F.lit(86_400_000)


def as_text(c: str | Column) -> Column:
    """A value as text: integers in plain decimal, strings unchanged."""
    return col_(c).cast("string")


def is_binary_target(c: str | Column = "bad") -> Column:
    """True when the default flag holds one of the two classes 0 and 1."""
    x = col_(c)
    return x.isNotNull() & x.isin(0, 1)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def money_label(c: str | Column) -> Column:
    """'$16,234.50mm': thousands separators, exactly 2 decimals."""
    return F.concat(F.lit("$"), F.format_number(col_(c), 2), F.lit("mm"))


def percent_label(c: str | Column) -> Column:
    """'3 %': thousands separators, no decimals."""
    return F.concat(F.format_number(col_(c), 0), F.lit(" %"))


def psi_shift(c: str | Column, minor: float = 10.0, major: float = 25.0) -> Column:
    """'stable' below ``minor``, 'minor' below ``major``, else 'major'."""
    x = col_(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < F.lit(minor), F.lit("stable"))
        .when(x < F.lit(major), F.lit("minor"))
        .otherwise(F.lit("major"))
    )


def null_mask(cols) -> list[Column]:
    """Which columns are null, as bit masks of up to 62 columns each.

    Spark's hash functions skip null values, so rows that differ only in
    where their nulls are would otherwise hash alike.
    """
    masks = []
    for start in range(0, len(cols), 62):
        bits = [
            F.when(col_(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, c in enumerate(cols[start:start + 62])
        ]
        total = bits[0]
        for b in bits[1:]:
            total = total + b
        masks.append(total)
    return masks


def row_hash(cols, second: bool = False) -> Column:
    """Non-negative hash of whole rows over ``cols``, null positions included.

    ``second`` gives an independent 32-bit hash (murmur3) for use alongside
    the default 63-bit one (xxhash64).
    """
    c = [col_(f"`{x}`") for x in cols] + null_mask(list(cols))
    if second:
        return F.hash(*c).cast("long") + F.lit(2**31)
    return F.shiftright(F.xxhash64(*c), 1)
