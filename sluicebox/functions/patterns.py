"""Pattern-based type inference for string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions import dates, numbers
from sluicebox.functions.base import ColumnLike, as_column, literal_map, fill_null
from sluicebox.functions.text import matches

# Maps each value pattern to its warehouse column type.
WAREHOUSE_TYPES = {
    "integer": "INT64",
    "numeric": "NUMERIC",
    "float": "FLOAT64",
    "boolean": "BOOLEAN",
    "time": "TIME",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
    "string": "STRING",
}
NUMERIC_DIGITS = 38
BOOLEAN = "(?i:true|false)"
TIME = dates.TIME_OF_DAY + r"(?:\.[0-9]+)?"

# Valid (day, month, year) regex combinations for the years 1900-2100.
_LEAP_YEAR = "(?!1900)(?:19|20)(?:[02468][048]|[13579][26])"
_VALID_DATE_PARTS = (
    ("(?:0?[1-9]|1[0-9]|2[0-8])", dates.MONTH, dates.YEAR),
    ("(?:29|30)", "(?:0?[13-9]|1[0-2])", dates.YEAR),
    ("31", "(?:0?[13578]|1[02])", dates.YEAR),
    ("29", "0?2", _LEAP_YEAR),
)
_VALID_DATE = "|".join(
    f"(?={dates.ISO_DATE}){year}-{month}-{day}|(?:{day}/{month}|{month}/{day})/{year}"
    for day, month, year in _VALID_DATE_PARTS
)


def value_pattern(trimmed: ColumnLike, tell_numeric: bool = True) -> Column:
    """Return the first pattern in WAREHOUSE_TYPES that matches a trimmed, non-missing value.

    Timestamps are matched by format only. Dates must be valid calendar dates in 1900-2100, in ISO,
    D/M/YYYY or M/D/YYYY format. If ``tell_numeric`` is False, long decimals are treated as floats.
    """
    value = as_column(trimmed)
    number_type = F.when(
        ~value.contains(".") & numbers.integer(value).isNotNull(), "integer"
    )
    if tell_numeric:
        fits_precision = F.length(F.translate(value, "-.", "")) <= NUMERIC_DIGITS
        number_type = number_type.when(
            matches(value, numbers.LONG_DECIMAL) & fits_precision, "numeric"
        )
    boolean_type = F.when(
        (F.octet_length(value) <= len("false")) & matches(value, BOOLEAN), "boolean"
    )
    timestamp_regex = (
        f"{dates.ISO_TIMESTAMP}|{dates.SLASH_DATE} {dates.LENIENT_TIME_OF_DAY}"
    )
    time_type = F.when(matches(value, timestamp_regex), "timestamp").when(
        matches(value, TIME), "time"
    )
    # Branch on two cheap checks first, so most values are tested against at most one regex.
    # Letters sort after ':' and digits sort before it.
    pattern = (
        F.when(value >= ":", boolean_type)
        .when(value.contains(":"), time_type)
        .when(matches(value, numbers.FLOAT), number_type.otherwise("float"))
        .when(matches(value, _VALID_DATE), "date")
    )
    return fill_null(pattern, "string")


def warehouse_type(pattern: ColumnLike) -> Column:
    """Return the warehouse type for a pattern, defaulting to STRING."""
    return fill_null(literal_map(WAREHOUSE_TYPES)[as_column(pattern)], "STRING")


def boolean(text: ColumnLike) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean, or return null."""
    return F.when(matches(text, BOOLEAN), as_column(text).cast("boolean"))


def read_as(text: ColumnLike, type_name: str) -> Column:
    """Parse a string as the given warehouse type, without trimming. Return null if invalid.

    TIME values remain strings because Spark has no time-of-day type.
    """
    parsers = {
        "INT64": numbers.integer,
        "NUMERIC": lambda value: numbers.plain_decimal(value, "decimal(38,9)"),
        "FLOAT64": numbers.floating,
        "BOOLEAN": boolean,
        "TIME": lambda value: F.when(matches(value, TIME), value),
        "TIMESTAMP": dates.iso_timestamp,
        "DATE": dates.iso_date,
        "STRING": as_column,
    }
    return parsers[type_name](as_column(text))
