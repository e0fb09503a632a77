"""Text rules: masks, plain decimals and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# One search token: a single Han character, or a maximal run of other letters and
# digits (Unicode categories L and N).  Everything else separates tokens.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"

# Eleven consecutive ASCII digits, split into the kept head (3), the hidden middle (4)
# and the kept tail (4).
PHONE_PATTERN = r"([0-9]{3})[0-9]{4}([0-9]{4})"


def plain_decimal(text: Column, type_: str = "decimal(18,2)") -> Column:
    """``text`` cast to ``type_`` when it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(type_))


def mask_name(name: Column) -> Column:
    """First character (one code point) followed by exactly two asterisks; an empty name
    gives ``**``; null stays null."""
    return F.when(name.isNotNull(), F.concat(F.substring(name, 1, 1), F.lit("**")))


def mask_phone(phone: Column) -> Column:
    """Hide digits 4 to 7 of every leftmost, non-overlapping run of 11 ASCII digits.
    Short or hyphenated numbers stay readable: this is not general anonymisation."""
    return F.regexp_replace(phone, PHONE_PATTERN, "$1****$2")


def slice_text(text: Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based) of ``text``, or null when the
    text is null or too short for that slice."""
    return F.when(F.length(text) >= start + length - 1, F.substring(text, start, length))


def tokens(text: Column) -> Column:
    """Search tokens of ``text`` in order of appearance, repeats kept; null gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1),
        F.array().cast("array<string>"),
    )
