"""Upload-date rules: partial export dates and relative page tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written for a date whose month and day are unknown: "year only, 2023".
YEAR_ONLY_SENTINEL = "0023.01.01"

# Exact export date form: four-digit year, two-digit month and day.
_EXPORT_DATE_TEXT = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"


def encode_partial_date(raw: Column) -> Column:
    """Rewrite export dates with an unknown day or month into sentinel dates.

    Null stays null. Text containing ``00.00`` becomes ``0023.01.01``. Other text
    containing ``00`` has every ``00`` replaced by ``01`` and then every ``20`` by
    ``10`` (so ``2024.03.00`` becomes ``1024.03.01``): month-precision dates land in
    years 1000-1999 and stay apart from day-precision ones. Anything else is unchanged.
    """
    shifted = F.replace(F.replace(raw, F.lit("00"), F.lit("01")), F.lit("20"), F.lit("10"))
    return (
        F.when(raw.contains("00.00"), F.lit(YEAR_ONLY_SENTINEL))
        .when(raw.contains("00"), shifted)
        .otherwise(raw)
    )


def parse_export_date(encoded: Column) -> Column:
    """``yyyy.MM.dd`` text to DATE; null unless the text is exactly that form and a real date."""
    return F.when(encoded.rlike(_EXPORT_DATE_TEXT), F.try_to_date(encoded, "yyyy.MM.dd"))


def extract_date_token(meta_line: Column) -> Column:
    """Upload-date token of a listing meta line such as ``3일 전 · 조회 12``.

    With the first ``·`` at 0-based position p >= 1 the token is the text before it
    less its last character; with p = 0 it is the line less its last character;
    without a dot it is the line less its last two characters.
    """
    p = F.instr(meta_line, "·") - 1
    n = F.char_length(meta_line)
    keep = F.when(p >= 1, p - 1).when(p == 0, n - 1).otherwise(n - 2)
    return F.when(meta_line.isNotNull(), F.substring(meta_line, F.lit(1), F.greatest(keep, F.lit(0))))


_DAY_COUNT = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _iso_timestamp(token: Column) -> Column:
    part = lambda pattern, i: F.regexp_extract(token, pattern, i).cast("int")
    date_only = F.try_make_timestamp_ntz(
        part(_ISO_DATE, 1), part(_ISO_DATE, 2), part(_ISO_DATE, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    with_time = F.try_make_timestamp_ntz(
        part(_ISO_DATETIME, 1),
        part(_ISO_DATETIME, 2),
        part(_ISO_DATETIME, 3),
        part(_ISO_DATETIME, 4),
        part(_ISO_DATETIME, 5),
        part(_ISO_DATETIME, 6),
    )
    return F.when(token.rlike(_ISO_DATE), date_only).when(token.rlike(_ISO_DATETIME), with_time)


def resolve_relative_date(token: Column, as_of: Column) -> Column:
    """Resolve a date token against the fetch time ``as_of`` (TIMESTAMP_NTZ).

    ``N일 전`` (N days ago) gives as-of minus N days, null when N is not an integer or no
    timestamp reaches so far;
    any other token with ``전`` (ago) gives as-of itself, even for hours, months or
    years; otherwise the token is read as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``,
    and is null when neither fits.
    """
    days = F.substring_index(token, "일", 1)
    days_num = F.when(days.rlike(_DAY_COUNT), F.trim(days).try_cast("int"))
    ago = F.try_subtract(as_of, F.make_interval(days=days_num))
    return (
        F.when(token.contains("전") & token.contains("일"), ago)
        .when(token.contains("전"), as_of)
        .otherwise(_iso_timestamp(token))
    )


def day_count_is_bad(token: Column) -> Column:
    """True when a ``...일 전`` token has no integer before its first ``일``."""
    days = F.substring_index(token, "일", 1)
    return token.contains("전") & token.contains("일") & ~days.rlike(_DAY_COUNT)
