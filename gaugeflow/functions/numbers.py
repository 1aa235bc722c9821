"""Strict conversions between numbers and strings.

A plain cast accepts padding, ``NaN``, hexadecimal and type suffixes. In a sensor line these
indicate corrupt data, so the parsers here validate the format first.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, length, lit, when

# Accepted integer and decimal formats; only decimals may have surrounding whitespace.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def is_finite(number: Column) -> Column:
    """Check that a value is not NaN or infinite; null for null. Supports Parquet pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional padding, sign, point and exponent; null if invalid."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def decimal_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``36.0`` or ``1.25E7``.

    Before Java 19, a cast formats some doubles with extra digits. Short results are unaffected,
    since no two decimals of up to 15 digits parse to the same normal double. All other values use
    the Jackson formatter bundled with Spark.
    """
    text = number.cast("string")
    is_normal = (F.abs(number) >= sys.float_info.min) | (number == 0)
    formatter = lit("com.fasterxml.jackson.core.io.NumberOutput")
    shortest = java_method(formatter, lit("toString"), number, lit(True))
    return when(is_normal & (length(text) <= 15), text).when(
        number.isNotNull(), shortest
    )
