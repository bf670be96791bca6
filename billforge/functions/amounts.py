"""Exact integer money.

Amounts are whole numbers of the smallest unit (cents, wei) carried as
``decimal(38,0)``. A well-formed amount is 1 to 38 ASCII digits and nothing
else; anything else (sign, space, point, exponent, 39+ digits) is malformed
and must be reported, never read as zero.

Division is never Spark's ``/`` or ``div`` on these values: ``/`` rounds to
six decimal places first and ``div`` returns a 64-bit integer. ``floordiv``
subtracts the remainder first so the division is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,0)"

# 1 to 38 ASCII digits, anchored at the true end of the text (``$`` would
# accept a trailing newline).
AMOUNT_PATTERN = r"^[0-9]{1,38}\z"
# The exported column holds up to 78 digits; values past 38 are valid but out
# of range for decimal(38,0).
WIDE_AMOUNT_PATTERN = r"^[0-9]{1,78}\z"


def is_amount(c: Column) -> Column:
    """True when ``c`` is 1 to 38 ASCII digits; false for null or anything else."""
    return F.coalesce(c.rlike(AMOUNT_PATTERN), F.lit(False))


def to_amount(c: Column) -> Column:
    """``c`` as ``decimal(38,0)`` when well formed, else null."""
    return F.when(is_amount(c), c.cast(MONEY))


def lit_amount(value: int) -> Column:
    return F.lit(str(int(value))).cast(MONEY)


def times(a: Column, b: Column) -> Column:
    """Exact product, null when it needs more than 38 digits."""
    return F.try_multiply(a.cast(MONEY), b.cast(MONEY)).cast(MONEY)


def plus(a: Column, b: Column) -> Column:
    return F.try_add(a.cast(MONEY), b.cast(MONEY)).cast(MONEY)


def minus(a: Column, b: Column) -> Column:
    return F.try_subtract(a.cast(MONEY), b.cast(MONEY)).cast(MONEY)


def _short_floordiv(n: Column, d: Column) -> Column:
    """``n // d`` for quotients of up to 32 digits, the most that Spark's division keeps."""
    return F.try_divide(F.try_subtract(n, F.pmod(n, d)), d).cast(MONEY)


def floordiv(n: Column, d: Column) -> Column:
    """Exact floor of ``n / d`` for integers, as Python's ``//``."""
    n = n.cast(MONEY)
    d = d.cast(MONEY)
    half = lit_amount(10 ** 19)
    high, low = _short_floordiv(n, half), F.pmod(n, half)
    rest = plus(times(F.pmod(high, d), half), low)
    return F.when(F.abs(d) < lit_amount(10 ** 12), plus(times(_short_floordiv(high, d), half), _short_floordiv(rest, d))).otherwise(_short_floordiv(n, d))


def scaled_floordiv(n: Column, d: Column, half_digits: int) -> Column:
    """Exact floor of ``n * 10^(2 * half_digits) / d`` for ``n >= 0`` and ``d > 0``;
    null when it needs more than 38 digits.

    The product itself may be longer than 38 digits: as in division by hand,
    the zeros are brought down in two halves, each appended to the remainder
    so far. Where ``d`` is too long for that, the product must fit."""
    n, d, half = n.cast(MONEY), d.cast(MONEY), pow10(half_digits)
    first = times(F.pmod(n, d), half)
    second = times(F.pmod(first, d), half)
    upper = plus(times(_short_floordiv(n, d), half), _short_floordiv(first, d))
    by_hand = plus(times(upper, half), _short_floordiv(second, d))
    return F.when(d < pow10(38 - half_digits), by_hand).otherwise(floordiv(times(n, pow10(2 * half_digits)), d))


def pow10(k: int) -> Column:
    return lit_amount(10 ** k)
