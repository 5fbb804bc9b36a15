"""Parse numbers from strings and format them exactly.

String-to-number casts are guarded by a regex check, because Spark's parser accepts values such as
'1d' or ' 7 ', and failed casts incur the cost of an exception per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, fill_null
from sluicebox.functions.text import SPACE_CLASS, is_filled, matches

INTEGER = "-?[0-9]+"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
WHOLE_DECIMAL = r"-?[0-9]+(?:\.0+)?"
FLOAT = PLAIN_DECIMAL + "(?:[eE][+-]?[0-9]+)?"
MAX_DECIMAL_PLACES = 6
LONG_DECIMAL = rf"-?[0-9]+\.[0-9]{{{MAX_DECIMAL_PLACES + 1},}}"
MICROS_PER_UNIT = 1_000_000

# Columns whose names contain one of these keywords are treated as monetary.
MONEY_KEYWORDS = (
    "valor",
    "preco",
    "price",
    "value",
    "amount",
    "money",
    "currency",
    "orcamento",
    "budget",
    "gold",
    "venda",
    "receita",
    "revenue",
)


def integer(text: ColumnLike) -> Column:
    """Parse digits with an optional minus sign as bigint. Return null if invalid or on overflow."""
    return _cast_if_matches(text, INTEGER, "bigint")


def whole_number(text: ColumnLike) -> Column:
    """Parse a whole number such as '7' or '7.0' as an exact bigint, or return null."""
    return F.when(
        matches(text, WHOLE_DECIMAL), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def plain_decimal(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fraction as ``data_type``, or return null."""
    return _cast_if_matches(text, PLAIN_DECIMAL, data_type)


def floating(text: ColumnLike) -> Column:
    """Parse a decimal with an optional exponent as a double, or return null."""
    return _cast_if_matches(text, FLOAT, "double")


def finite_or_null(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def number_or_zero(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a metric from a string, defaulting to 0 for missing or invalid values."""
    return fill_null(plain_decimal(text, data_type), 0)


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def money(text: ColumnLike) -> Column:
    """Parse a Brazilian currency string: 'R$ 1.234,56' becomes 1234.56, '198.000' becomes 198000.

    Return null for blank input and 0 if it does not parse as a single number. Signs are ignored.
    """
    cleaned = _keep_digits_and_separators(text)
    with_decimal_point = (
        F.when(matches(cleaned, r"[0-9]{0,3}\.[0-9]{0,2}"), cleaned)
        .when(matches(cleaned, "[0-9]*,[0-9]{3,}"), F.replace(cleaned, F.lit(",")))
        .otherwise(F.translate(cleaned, ",.", "."))
    )
    number = F.regexp_substr(
        with_decimal_point, F.lit(r"\A(?:[0-9]++\.?[0-9]*|\.[0-9]+)\z")
    )
    return F.when(is_filled(text), fill_null(number.cast("double"), 0.0))


def money_is_suspect(text: ColumnLike) -> Column:
    """Flag values like '1500.00', where :func:`money` treats the dot as a thousands separator."""
    return fill_null(
        matches(_keep_digits_and_separators(text), r"[0-9]{4,}\.[0-9]{0,2}"), False
    )


def is_long_decimal(text: ColumnLike) -> Column:
    """Check whether the trimmed string is a decimal with more than MAX_DECIMAL_PLACES places."""
    pattern = f"{SPACE_CLASS}*{LONG_DECIMAL}{SPACE_CLASS}*"
    return as_column(text).contains(".") & matches(text, pattern)


def round_long_decimal(text: ColumnLike) -> Column:
    """Round long decimals to six places, half away from zero, leaving other values unchanged.

    Rounding operates on the digit string, so it is exact at any precision.
    """
    prefix_pattern = rf"[0-9]+\.[0-9]{{{MAX_DECIMAL_PLACES}}}"
    truncated = F.regexp_extract(text, prefix_pattern, 0)
    rounds_up = F.rlike(text, F.lit(prefix_pattern + "[5-9]"))
    rounded = F.when(rounds_up, _increment_last_digit(truncated)).otherwise(truncated)
    padding_pattern = r"\A0+(?=[0-9])|\.?0+\z"
    signed = F.concat(
        F.regexp_extract(text, "-", 0), F.regexp_replace(rounded, padding_pattern, "")
    )
    normalized = F.regexp_replace(signed, r"\A-0\z", "0")
    return F.when(is_long_decimal(text), normalized).otherwise(as_column(text))


def decimal_text(number: ColumnLike) -> Column:
    """Format a double with at most six decimal places and no scientific notation."""
    fixed_point = (
        as_column(number).try_cast(f"decimal(38,{MAX_DECIMAL_PLACES})").cast("string")
    )
    return F.regexp_replace(fixed_point, r"\.?0+\z", "")


def two_decimals(number: ColumnLike) -> Column:
    """Round a double to two decimal places, half away from zero. Missing values become 0.

    Rounding uses the decimal representation, so 2.675 becomes 2.68.
    """
    return fill_null(finite_or_null(number), 0.0).try_cast("decimal(18,2)")


def micros_to_currency(micros: ColumnLike) -> Column:
    """Convert micros (millionths of a unit) to a two-decimal currency amount. Nulls become 0."""
    amount = fill_null(micros, 0).cast("decimal(19,0)") / MICROS_PER_UNIT
    return amount.cast("decimal(18,2)")


def percent_text(ratio: ColumnLike) -> Column:
    """Format a ratio as a percentage: 0.123 becomes '12.30%', and missing values become '0.00%'."""
    percentage = fill_null(finite_or_null(ratio), 0.0).try_cast("decimal(34,4)") * 100
    return F.concat(percentage.cast("decimal(36,2)").cast("string"), F.lit("%"))


def _cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))


def _keep_digits_and_separators(text: ColumnLike) -> Column:
    return F.regexp_replace(text, "[^0-9.,]+", "")


def _increment_last_digit(digits: Column) -> Column:
    """Increment the last digit of a decimal string, carrying through any trailing nines."""
    padded = F.concat(F.lit("0"), digits)
    carry_pattern = r"[0-8][9.]*\z"
    incremented = F.translate(
        F.regexp_extract(padded, carry_pattern, 0), "0123456789", "1234567890"
    )
    return F.concat(F.regexp_replace(padded, carry_pattern, ""), incremented)
