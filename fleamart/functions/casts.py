"""Lenient number parsing for exported text columns and page labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, optionally followed by a fraction; the integer part is captured.
_DECIMAL_TEXT = r"^([+-]?[0-9]+)(?:\.[0-9]+)?$"
# Plain integer text: optional sign and digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# ASCII white space at either end.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def strip_ascii_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lenient_int(c: Column) -> Column:
    """Cast text to INT the lenient way.

    Surrounding white space is ignored; a fraction is truncated; anything that is
    not a signed decimal number, or does not fit 32 bits, becomes null.
    """
    s = strip_ascii_space(c)
    whole = F.regexp_extract(s, _DECIMAL_TEXT, 1)
    return F.when(s.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def integer_text_to_long(c: Column) -> Column:
    """Signed decimal integer text (white space around allowed) to BIGINT; else null."""
    s = strip_ascii_space(c)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("long"))


def parse_price_label(label: Column) -> Column:
    """'1,250,000원' -> 1250000: drop every 원 and comma, then read a 64-bit integer."""
    return integer_text_to_long(F.translate(label, "원,", ""))


def parse_listing_num(href: Column) -> Column:
    """Listing number from a result link: drop the first 9 characters, read the rest as an integer."""
    return integer_text_to_long(F.substring(href, 10, 1 << 30))
