"""Strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits, after removing edge U+0020 only.

    Returns an ``int`` or null for anything else: empty, letters, decimals,
    exponents, non-ASCII digits, or a value outside the 32-bit signed range.
    Leading zeros are allowed.
    """
    trimmed = F.regexp_replace(text, r"^ +| +\z", "")
    parts = F.regexp_extract(trimmed, r"^([+-]?)0*([0-9]+)\z", 2)
    sign = F.regexp_extract(trimmed, r"^([+-]?)0*([0-9]+)\z", 1)
    ok = trimmed.rlike(r"^[+-]?[0-9]+\z") & (F.length(parts) <= 10)
    magnitude = F.when(ok, parts.cast("bigint"))
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(signed.between(INT_MIN, INT_MAX), signed.cast("int"))


def trimmed_int(text: Column) -> Column:
    """Integer text with surrounding whitespace removed, or null when not an integer."""
    return F.trim(text).try_cast("int")
