"""Numeric parsing and arithmetic helpers for published rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, replace, try_divide

_PLAIN_DECIMAL = (
    r"\A\p{IsWhite_Space}*+([+-]?[0-9]++(?:[.,][0-9]++)?)\p{IsWhite_Space}*+\z"
)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain decimal with a point or comma separator, ignoring surrounding whitespace.

    Returns null for anything else, including exponents, thousands separators and values that overflow
    ``data_type``. Extra decimal places are rounded half away from zero.
    """
    return replace(
        regexp_extract(text, _PLAIN_DECIMAL, 1), lit(","), lit(".")
    ).try_cast(data_type)


def decimal_literal(value: float | Decimal) -> Column:
    """Return an exact decimal literal, avoiding floating-point error when a rate equals a threshold."""
    return lit(Decimal(str(value)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would lose precision."""
    dividend, divisor = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))
