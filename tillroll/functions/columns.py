"""Scalar column functions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` and gives the same
answer whether or not the session runs in ANSI mode: divisions use ``try_divide`` and casts
that could overflow are clamped first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647
INT32_MIN = -2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(amount="sale_amount", quantity="quantity") -> Column:
    """Amount divided by quantity as a double; NULL when quantity is 0 or either side is NULL."""
    return F.try_divide(_col(amount).cast("double"), _col(quantity).cast("double"))


def round_half_away(x) -> Column:
    """Round to whole units with ties away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(x), 0)


def round_half_even(x) -> Column:
    """Round to whole units with ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(x), 0)


def saturating_int(x) -> Column:
    """Cast a double to INT by truncation, clamping values outside the 32-bit range to its ends.

    NULL stays NULL. ``least``/``greatest`` would skip NULLs and ``try_cast`` would turn
    overflow into NULL, so the clamp is spelled out with ``when``.
    """
    c = _col(x)
    return (
        F.when(c >= F.lit(float(INT32_MAX)), F.lit(INT32_MAX))
        .when(c <= F.lit(float(INT32_MIN)), F.lit(INT32_MIN))
        .otherwise(c.cast("int"))
    )


def store_int(x) -> Column:
    """Round half away from zero, then store as a saturated INT."""
    return saturating_int(round_half_away(x))


def floor_at_minimum(x, minimum) -> Column:
    """Raise a value to at least ``minimum``; NULL stays NULL."""
    c = _col(x)
    return F.when(c < F.lit(minimum), F.lit(minimum)).otherwise(c)


def in_int32(x) -> Column:
    """True when a non-NULL integer value fits the signed 32-bit range."""
    c = _col(x)
    return c.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def average_one_decimal(total, n) -> Column:
    """``total / n`` rounded once to one decimal, ties away from zero, as DECIMAL(18,1).

    Computed exactly in integers: with ``q = floor((20*|total| + n) / (2*n))`` the result is
    ``sign(total) * q / 10``. No intermediate rounding can push a value over a tie, which
    ``round(avg(x), 1)`` does (it rounds to four places first). NULL when ``n`` is 0 or
    ``total`` is NULL.
    """
    s = _col(total).cast("decimal(38,0)")
    k = _col(n).cast("decimal(38,0)")
    numerator = F.abs(s) * F.lit(20) + k
    denominator = k * F.lit(2)
    q = (numerator - numerator % denominator) / denominator
    return F.when(
        (k > 0) & s.isNotNull(),
        (F.signum(s).cast("decimal(38,0)") * q / F.lit(10)).cast("decimal(18,1)"),
    )


def region_length(region="region") -> Column:
    """Characters in a region with trailing spaces removed; leading spaces count."""
    return F.length(F.rtrim(_col(region)))


def utc_date(ts="loaded_at") -> Column:
    """Calendar date in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def row_hash(columns) -> Column:
    """A 64-bit hash of a row's columns. Hashing skips NULLs, so where they stand is hashed too."""
    nulls = F.concat(*[F.when(_col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*[_col(c) for c in columns], nulls)


def null_safe_key(*cols) -> Column:
    """A struct of the given columns; equal structs mean the rows are equal with NULLs equal."""
    return F.struct(*[_col(c) for c in cols])
