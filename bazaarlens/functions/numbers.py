"""Numbers stored as text, and money shown as text.

The shop stores quantities and amounts as free text.  The database reads such a
text as a number by taking its leading numeric prefix (after white space) and
falls back to zero when there is none; a NULL stays NULL.  ``num`` reproduces
that with built-in expressions so it stays inside whole-stage code generation.
Casts use ``try_cast`` because Spark's ANSI mode would fail the whole job on one
bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact numbers: six decimals, room for 32 integer digits.
NUMBER = DecimalType(38, 6)

# Leading numeric prefix of a text: optional white space, optional sign, digits
# with an optional point and digits (or a point and digits), optional exponent.
NUMBER_PREFIX_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# The digits before any exponent of such a prefix; without a nonzero digit the value is 0.
MANTISSA_PATTERN = r"^[+-]?([0-9]*\.?[0-9]*)"

# A clean number text: optional minus, digits, optionally a point and digits.
CLEAN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: Column | str) -> Column:
    """Text to exact number: leading numeric prefix, else 0; NULL stays NULL.

    '12abc' -> 12, ' 3' -> 3, '' -> 0, 'N/A' -> 0, '1,299.00' -> 1,
    '12.5 EUR' -> 12.5, '0e46' -> 0.  Rounded to 6 decimals, halves away from
    zero.  A prefix too large for 32 integer digits (such as '5e99') gives NULL
    rather than a wrong number.
    """
    text = _col(c)
    prefix = F.regexp_extract(text, NUMBER_PREFIX_PATTERN, 1)
    mantissa = F.regexp_extract(prefix, MANTISSA_PATTERN, 1)
    return (
        F.when(text.isNull(), F.lit(None).cast(NUMBER))
        .when(~mantissa.rlike("[1-9]"), F.lit(0).cast(NUMBER))
        .otherwise(prefix.try_cast(NUMBER))
    )


def is_clean_number(c: Column | str) -> Column:
    """True when the text is wholly an optional '-', digits and optional decimals."""
    return _col(c).rlike(CLEAN_NUMBER_PATTERN)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def round2(c: Column | str) -> Column:
    """Round a double to cents, exact halves to even (0.125 -> 0.12)."""
    return F.rint(to_double(c) * F.lit(100.0)) / F.lit(100.0)


def plain_number_text(c: Column | str) -> Column:
    """A number as the shortest plain decimal text with at most two decimals.

    No padding, no exponent, no separators: 12.5 -> '12.5', 12 -> '12',
    12345678.5 -> '12345678.5', -5 -> '-5'.  NULL stays NULL.
    """
    fixed = _col(c).cast(DecimalType(38, 2)).cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")


def money_text(c: Column | str) -> Column:
    """Dollar text of an amount already rounded to cents: '$12.5', '$-5', '$0'."""
    return F.concat(F.lit("$"), plain_number_text(c))


def refund_money_text(c: Column | str) -> Column:
    """Dollar text of a refunded amount (a non-negative value): '-$10'."""
    return F.concat(F.lit("-$"), plain_number_text(c))
