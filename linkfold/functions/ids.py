"""Lossless casts from loosely typed values to 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, format_string, lit, raise_error, when
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

# Code points 0x00-0x20 (control characters and space) count as padding.
_PADDING_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Beyond these magnitudes, a floating-point type cannot distinguish consecutive integers.
_EXACT_FLOAT_LIMITS = {FloatType(): 2**24, DoubleType(): 2**53}


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(_PADDING_CHARS))


def parse_id(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def try_id(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to a 64-bit id, or null if invalid or lossy, regardless of ANSI mode."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, NumericType):
        converted = value.try_cast("bigint")
        is_exact = converted == value
        if data_type in _EXACT_FLOAT_LIMITS:
            is_exact &= F.abs(value) < _EXACT_FLOAT_LIMITS[data_type]
        return when(is_exact, converted)
    return parse_id(strip_padding(value.cast("string")))


def strict_id(value: Column, data_type: DataType) -> Column:
    """Like ``try_id``, but fail the job on an invalid id and report it. Nulls pass through."""
    converted = try_id(value, data_type)
    if isinstance(data_type, IntegralType):
        return converted
    error_message = format_string(
        "'%s' is not a 64-bit integer id", value.cast("string")
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(error_message)))
