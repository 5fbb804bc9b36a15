"""Parse and normalize dates and timestamps, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column
from sluicebox.functions.text import matches

SECONDS_PER_DAY = 86_400

# Regex fragments for the supported formats. Ranges are checked per field, not against a calendar.
DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
MONTH = "(?:0?[1-9]|1[0-2])"
YEAR = "(?:19[0-9]{2}|20[0-9]{2}|2100)"
TIME_OF_DAY = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
PADDED_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
LENIENT_TIME_OF_DAY = "[0-9]{1,2}:[0-9]{2}:[0-9]{2}"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SLASH_DATE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
ZONE = "(?:Z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)"
ISO_TIMESTAMP = (
    ISO_DATE + r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?" + f"(?: ?{ZONE})?"
)
ISO_DATE_OR_TIMESTAMP = ISO_DATE + "(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
DAY_FIRST = "[0-9]{2}/[0-9]{2}/[0-9]{4}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
EPOCH = "[0-9]{1,10}|[0-9]{13}"

# Output formats for Unix timestamps, using the groups year ($1), month ($2), day ($3), time ($4).
EPOCH_FORMATS = {
    "timestamp": "$1-$2-$3 $4",
    "iso": "$1-$2-$3T$4",
    "day_first": "$3/$2/$1",
}

WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def iso_date(text: ColumnLike) -> Column:
    """Parse 'YYYY-MM-DD' as a date. Return null for other formats and invalid dates."""
    return F.when(
        matches(text, f"(?!0000){ISO_DATE}"), as_column(text).try_cast("date")
    )


def iso_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO-style timestamp, defaulting to UTC if it has no zone. Return null if invalid."""
    with_seconds = F.regexp_replace(text, r"\A(.{11}[0-9]+:[0-9]{2})(?!:)", "$1:00")
    with_zone = F.regexp_replace(with_seconds, r"\A.{11}[0-9:.]+\z", "$0Z")
    # Fast path: nearly all repaired values match the first branch and need no regex replacement.
    normalized = F.when(
        matches(text, f"(?!0000){ISO_DATE} {LENIENT_TIME_OF_DAY}"),
        F.concat(text, F.lit("Z")),
    ).when(matches(text, f"(?!0000){ISO_TIMESTAMP}"), with_zone)
    return normalized.try_cast("timestamp")


def zoned_timestamp(text: ColumnLike) -> Column:
    """Parse an API timestamp with a required zone ('Z', '.123Z' or '-03:00'), or return null."""
    zone_pattern = r"(?:(?:\.[0-9]{1,6})?Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"
    wall_clock = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    # Apply the offset manually because Spark rejects offsets beyond 18 hours.
    offset = F.replace(F.regexp_substr(text, F.lit(r"[+-][0-9:]{4,5}\z")), F.lit(":"))
    hhmm = F.coalesce(offset.cast("int"), F.lit(0))
    offset_minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    fraction_micros = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 6, "0").cast(
        "bigint"
    )
    epoch_micros = (
        F.unix_seconds(wall_clock) - offset_minutes * 60
    ) * 1_000_000 + fraction_micros
    is_valid = matches(text, f"(?!0000){ISO_DATE}T{PADDED_TIME_OF_DAY}{zone_pattern}")
    return F.when(is_valid, F.timestamp_micros(epoch_micros))


def written_day(text: ColumnLike) -> Column:
    """Return the date of an ISO date or 'T' timestamp without zone conversion; null if invalid."""
    time_pattern = (
        rf"T{PADDED_TIME_OF_DAY}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
    )
    return F.when(
        matches(text, f"{ISO_DATE}(?:{time_pattern})?"),
        iso_date(F.substring(text, 1, 10)),
    )


def cut_timestamp_to_date(text: ColumnLike) -> Column:
    """Truncate strings starting with 'YYYY-MM-DDTHH:MM:SS' to the date part.

    Invalid dates and other formats are returned unchanged.
    """
    date_part = F.substring(text, 1, 10)
    is_timestamp = F.rlike(
        text, F.lit(rf"\A{ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}")
    )
    return F.when(is_timestamp & iso_date(date_part).isNotNull(), date_part).otherwise(
        as_column(text)
    )


def repair_date(trimmed: ColumnLike) -> Column:
    """Convert a trimmed 'D/MM/YYYY' string to ISO format, or null if a field is out of range."""
    value = as_column(trimmed)
    return F.when(~matches(value, "|[0-9]{1,2}/[0-9]{2}/[0-9]{4}"), value).when(
        matches(value, f"{DAY}/{MONTH}/{YEAR}"),
        _reorder_year_first(value, day_first=True),
    )


def repair_timestamp(trimmed: ColumnLike) -> Column:
    """Normalize a trimmed timestamp string to year-first format.

    Slash-separated dates are reordered, and zone suffixes are dropped without adjusting the time.
    Ambiguous values such as '05/06/2024 ...' are parsed day first, with month first as a fallback.
    """
    value = as_column(trimmed)
    return (
        F.when(
            matches(value, f"{DAY}/{MONTH}/{YEAR} {TIME_OF_DAY}"),
            _reorder_year_first(value, day_first=True),
        )
        .when(
            matches(value, f"{MONTH}/{DAY}/{YEAR} {TIME_OF_DAY}"),
            _reorder_year_first(value, day_first=False),
        )
        .when(
            value != "",
            F.regexp_replace(
                value, rf"\A({ISO_DATE} {LENIENT_TIME_OF_DAY}) {ZONE}\z", "$1"
            ),
        )
    )


def day_first_to_iso(text: ColumnLike) -> Column:
    """Convert a valid 'DD/MM/YYYY[ HH:MM[:SS]]' string to ISO format.

    Times without seconds get ':00' appended. Other values are returned unchanged.
    """
    date_fields = (
        F.substring(text, 7, 4),
        F.substring(text, 4, 2),
        F.substring(text, 1, 2),
    )
    date_part = F.concat_ws("-", *date_fields)
    time_part = F.regexp_replace(F.substring(text, 11, 9), r"\A.{6}\z", "$0:00")
    is_valid = (
        matches(text, DAY_FIRST)
        & matches(time_part, f"| {TIME_OF_DAY}")
        & iso_date(date_part).isNotNull()
    )
    return F.when(is_valid, F.concat(date_part, time_part)).otherwise(as_column(text))


def epoch_to_text(text: ColumnLike, layout: str = "timestamp") -> Column:
    """Format Unix seconds (up to 10 digits) or milliseconds (13) in UTC using one of EPOCH_FORMATS.

    '' and '0' are sentinels for "never" and become null. Other values are returned unchanged.
    """
    text = as_column(text)
    seconds = F.substring(text, 1, 10).cast("bigint")
    wall_clock = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    # Avoid date_format, which uses the session time zone and shifts times that fall in DST gaps.
    pattern = r"\A(....)-(..)-(..) (.+)"
    formatted = F.regexp_replace(
        wall_clock.cast("string"), pattern, EPOCH_FORMATS[layout]
    )
    return (
        F.when(text.isin("", "0"), None)
        .when(matches(text, EPOCH), formatted)
        .otherwise(text)
    )


def parse_long_english_date(text: ColumnLike) -> Column:
    """'Monday, January 6th 2025' as a date, in any case and whether or not the weekday fits."""
    pattern = (
        rf"(?i)\A(?:{'|'.join(WEEKDAY_NAMES)}), ({'|'.join(MONTH_NAMES)}) "
        r"([0-9]{1,2})(?:st|nd|rd|th)? (?!0000)([0-9]{4})\z"
    )
    normalized = F.regexp_replace(text, pattern, "$1 $2 $3")
    return F.when(matches(text, pattern), F.try_to_date(normalized, "MMMM d yyyy"))


def format_unpadded_date(date: ColumnLike) -> Column:
    """Format a date as year-month-day without leading zeros, e.g. '2025-1-6'."""
    return F.regexp_replace(as_column(date).cast("string"), r"\b0+(?=[0-9])", "")


def _reorder_year_first(text: Column, day_first: bool) -> Column:
    replacement = "$3-$2-$1" if day_first else "$3-$1-$2"
    reordered = F.regexp_replace(text, r"\A([0-9]+)/([0-9]+)/([0-9]+)", replacement)
    is_padded = F.octet_length(text).isin(len("DD/MM/YYYY"), len("DD/MM/YYYY HH:MM:SS"))
    return F.when(is_padded, reordered).otherwise(
        F.regexp_replace(reordered, r"\b[0-9]\b", "0$0")
    )
