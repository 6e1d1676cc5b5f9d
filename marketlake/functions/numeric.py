"""Exact decimal arithmetic as Spark column expressions.

Means and ratios are rounded once, half away from zero, from the exact
quotient. Spark's own ``avg`` on decimals rounds to an intermediate scale
first (and on longs returns a double), which can move the last digit, so the
quotients here are built from integer sums and counts:

    round(a / b) = sign(a * b) * ((2|a| + |b|) div (2|b|))

``div`` is Spark's integral division; it is exact whenever the quotient fits a
long, which holds for every mean or ratio of prices and volumes.

Vendor doubles become warehouse decimals through Spark's cast, which takes the
double's shortest decimal form and rounds half up at the target scale
(1.005 becomes 1.01). ``try_cast`` turns overflow into NULL so that the
caller can tell unstorable values from NaN.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"

# Largest absolute price a decimal(10,2) column holds is 99999999.99.
PRICE_LIMIT = Decimal("100000000.00")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_div(num: Column | str, den: Column | str) -> Column:
    """Integer nearest to num / den, halves away from zero; NULL if den is 0 or NULL.

    Both operands must be integer valued (longs or scale-0 decimals).
    """
    n = _col(num).cast(INT38)
    d = _col(den).cast(INT38)
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("long")).when(negative, -q).otherwise(q)


def scaled(q: Column, scale: int, target: str) -> Column:
    """Turn an integer count of 10**-scale units into a decimal of the target type."""
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (q.cast(INT38) * unit).cast(target)


def exact_mean(total: Column | str, count: Column | str, scale: int, target: str) -> Column:
    """Mean of values whose exact sum is ``total`` (a scale-s decimal or long).

    ``total`` must already be expressed in units of 10**-scale (for a two-place
    mean of prices pass the sum in cents). NULL when count is 0.
    """
    return scaled(rounded_div(total, count), scale, target)


def cents(price: Column | str) -> Column:
    """A decimal(10,2) price as an integer number of cents (scale-0 decimal)."""
    return (_col(price) * F.lit(100)).cast(INT38)


def to_price(x: Column | str) -> Column:
    """A vendor double rounded half away from zero to cents; NULL for NULL, NaN or overflow."""
    return _col(x).try_cast("decimal(10,2)")


def price_overflows(x: Column | str) -> Column:
    """True when a vendor price is a number that does not fit decimal(10,2) after rounding."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & to_price(c).isNull()


def to_volume(v: Column | str) -> Column:
    """A vendor volume rounded half away from zero to a whole number, as a long."""
    return _col(v).try_cast(INT38).try_cast("long")


def volume_unstorable(v: Column | str, max_digits: int | None = None) -> Column:
    """True when a vendor volume is NaN, does not fit a long, or has more than max_digits digits."""
    c = _col(v)
    rounded = to_volume(c)
    bad = F.isnan(c) | (c.isNotNull() & rounded.isNull())
    if max_digits is not None:
        bad = bad | (F.abs(rounded) >= F.lit(10**max_digits))
    return F.coalesce(bad, F.lit(False))


def to_decimal(x: Column | str, precision: int, scale: int) -> Column:
    """A double rounded half away from zero to decimal(precision, scale); NULL on NaN or overflow."""
    return _col(x).try_cast(f"decimal({precision},{scale})")


def decimal_overflows(x: Column | str, precision: int, scale: int) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & to_decimal(c, precision, scale).isNull()


def nan_to_null(x: Column | str) -> Column:
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_bad_close(close: Column | str) -> Column:
    """A close that fails the feed check: NULL, NaN, zero or negative.

    Spark orders NaN above every number, so NaN must be tested explicitly.
    """
    c = _col(close)
    return c.isNull() | F.isnan(c) | (c <= 0)
