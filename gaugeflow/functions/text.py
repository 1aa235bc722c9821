"""String expressions for tokenization, length and decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    encode,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    shiftright,
    split,
    when,
)


def split_tokens(text: Column, separator: str) -> Column:
    """Split on the ``separator`` character, dropping only trailing empty tokens.

    An empty string yields one empty token; a string of only separators yields none.
    """
    pattern = re.escape(separator)
    trimmed = rtrim(text, lit(separator))
    return (
        when(~text.endswith(separator), split(text, pattern))
        .when(trimmed != "", split(trimmed, pattern))
        .otherwise(array())
    )


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))
