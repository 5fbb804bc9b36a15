"""Parse free-form dates in English or Portuguese.

'Monday, January 6th 2025, 7:47 am', '3 de março de 2024', '6.1.25', 'Jan 2024' and '3/1' are all
accepted. A missing year or day stays null rather than defaulting to the current date, so the result
does not depend on when the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions import dates
from sluicebox.functions.base import ColumnLike, case_when, literal_map
from sluicebox.functions.text import empty_to_null, matches
from sluicebox.operators.columns import with_pushdown_barrier

PORTUGUESE_MONTHS = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)
PORTUGUESE_WEEKDAYS = (
    "segunda",
    "terça",
    "quarta",
    "quinta",
    "sexta",
    "sábado",
    "domingo",
)
# Two-digit years below this value are interpreted as 20xx.
CENTURY_PIVOT = 70
# A leap year, so that 29 February is valid when no year is given.
_PLACEHOLDER_YEAR = 2000


def _name_variants_pattern(*names: str) -> str:
    """Build a regex for the names and their three-letter abbreviations, with or without accents."""
    pattern = "|".join([*names, *sorted({name[:3] for name in names})])
    return "(?:" + pattern.replace("ç", "[çc]").replace("á", "[áa]") + ")"


_MONTH_NUMBERS = {
    name[:3]: number
    for names in (dates.MONTH_NAMES, PORTUGUESE_MONTHS)
    for number, name in enumerate(names, 1)
}
_MONTH = _name_variants_pattern(*dates.MONTH_NAMES, *PORTUGUESE_MONTHS, "sept")
_WEEKDAY = rf"\A{_name_variants_pattern(*dates.WEEKDAY_NAMES, *PORTUGUESE_WEEKDAYS)}(?:-feira)?\.?,? +"
_TIME = (
    r"(?:(?<=[0-9])t|,? +(?:(?:at|[àa]s) +)?)"
    r"(?:(?:0?[1-9]|1[0-2])(?::[0-5][0-9]){0,2} ?[ap]\.?m\.?"
    r"|(?:[01]?[0-9]|2[0-3])(?:h(?:[0-5][0-9])?|:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?))"
    rf"(?: ?{dates.ZONE.lower()})?\z"
)
_FILLER = r"(?<=[0-9])(?:st|nd|rd|th|º)| (?:de|of)(?= )|,(?= )|(?<=[a-z])\.(?= |\z)"
_SEPARATOR = "[-/. ]+"
_SHORT = "([0-9]{1,2})"
_YEAR = "([0-9]{4}|[0-9]{2})"
_FULL_YEAR = "([0-9]{4})"

# Supported date patterns, each with a replacement that normalizes it to 'year month day'.
_DATE_FORMATS = (
    (f"{_FULL_YEAR}[-/.]{_SHORT}[-/.]{_SHORT}", "$1 $2 $3"),
    (f"{_SHORT}([-/.])({dates.MONTH})\\2{_YEAR}", "$4 $3 $1"),
    (f"{_SHORT}([-/.]){_SHORT}\\2{_YEAR}", "$4 $1 $3"),
    (f"{_SHORT}/({dates.MONTH})", " $2 $1"),
    (f"{_SHORT}/{_SHORT}", " $1 $2"),
    (f"{_SHORT}/{_FULL_YEAR}", "$2 $1 "),
    (f"{_SHORT}{_SEPARATOR}({_MONTH})(?:{_SEPARATOR}{_YEAR})?", "$3 $2 $1"),
    (f"({_MONTH}){_SEPARATOR}{_SHORT}(?:{_SEPARATOR}{_YEAR})?", "$3 $1 $2"),
    (f"({_MONTH}){_SEPARATOR}{_FULL_YEAR}", "$2 $1 "),
    (f"{_FULL_YEAR}{_SEPARATOR}({_MONTH})(?:{_SEPARATOR}{_SHORT})?", "$1 $2 $3"),
)


def with_free_date(df: DataFrame, text: ColumnLike, name: str) -> DataFrame:
    """Parse trimmed text into a struct column; null unless the whole text is a date in 1900-2100.

    The struct has ``year``, ``month``, ``day``, ``date`` (null if any part is missing) and
    ``has_time``. Ambiguous numeric dates are parsed day-first.
    """
    has_date_prefix = F.rlike(text, F.lit(rf"(?iu)\A(?:[0-9]|{_MONTH}\b|{_WEEKDAY})"))
    lowercased = with_pushdown_barrier(
        df, "_text", F.when(has_date_prefix, F.lower(text))
    )
    strip_pattern = f"{_WEEKDAY}|{_TIME}|{_FILLER}"
    stripped = lowercased.withColumn(
        "_bare", F.regexp_replace("_text", strip_pattern, "")
    )
    normalized = case_when(
        (
            matches("_bare", pattern),
            F.regexp_replace("_bare", rf"\A{pattern}\z", replacement),
        )
        for pattern, replacement in _DATE_FORMATS
    )
    tokenized = stripped.withColumn("_pieces", F.split(normalized, " "))
    parsed = tokenized.withColumn(name, _validate_date("_pieces", "_text"))
    return parsed.drop("_text", "_bare", "_pieces")


def _validate_date(parts: str, text: str) -> Column:
    year_text, month_text, day_text = (
        empty_to_null(F.get(parts, index)) for index in range(3)
    )
    raw_year = year_text.cast("int")
    day = day_text.cast("int")
    century = F.when(raw_year < CENTURY_PIVOT, 2000).otherwise(1900)
    year = F.when(F.length(year_text) == 2, raw_year + century).otherwise(raw_year)
    month_numbers = literal_map(_MONTH_NUMBERS, "int")
    month = F.coalesce(
        month_numbers[F.substring(month_text, 1, 3)], month_text.try_cast("int")
    )

    filled_year = F.coalesce(year, F.lit(_PLACEHOLDER_YEAR))
    filled_date = F.concat_ws(
        "-", filled_year, month, F.coalesce(day, F.lit(1))
    ).try_cast("date")
    result = F.struct(
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        F.when(year.isNotNull() & day.isNotNull(), filled_date).alias("date"),
        F.rlike(text, F.lit(_TIME)).alias("has_time"),
    )
    return F.when(
        month.isNotNull() & filled_year.between(1900, 2100) & filled_date.isNotNull(),
        result,
    )
