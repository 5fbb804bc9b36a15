"""Text cleaning functions. Whitespace always refers to the Unicode White_Space property."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, fill_null

_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODE_POINTS))
# The same characters, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_TRIMMED = f"(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?"

# Tokens that represent a missing value in text exports.
MISSING_TOKENS = ("", "null", "NULL", "None", "NA", "N/A", "n/a", "NaN", "nan")
# Value cleaning also treats "Null" as missing, whereas type inference treats it as text.
NULL_TOKENS = (*MISSING_TOKENS, "Null")
# Tokens that represent a true flag.
TRUE_TOKENS = ("True", "true", "1")
# Tokens that represent an empty label list in board exports.
EMPTY_LABEL_TOKENS = ("[]", "nan", "null")


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def trim(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace."""
    return F.regexp_extract(text, _TRIMMED, 0)


def trim_cell(column: str) -> Column:
    """Apply :func:`trim` with a fast path that skips the regex for most unpadded values."""
    has_visible_ends = _starts_with_visible_ascii(column) & _starts_with_visible_ascii(
        F.substring(column, -1, 1)
    )
    return F.when(has_visible_ends, F.col(column)).otherwise(trim(column))


def is_filled(text: ColumnLike) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return fill_null(
        _starts_with_visible_ascii(text) | F.rlike(text, F.lit(_NOT_SPACE)), False
    )


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnLike) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def is_one_of(text: ColumnLike, words: Sequence[str]) -> Column:
    """Check whether the text equals one of ``words``, short-circuiting if it is too long to match."""
    max_bytes = max(len(word.encode()) for word in words)
    return (F.octet_length(text) <= max_bytes) & as_column(text).isin(*words)


def words_to_null(text: ColumnLike, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``words`` with null."""
    return F.when(~is_one_of(text, words), as_column(text))


def first_non_blank(*texts: ColumnLike) -> Column:
    """Return the first non-blank value, trimmed."""
    return F.coalesce(*map(trim_to_null, texts))


def single_line(text: ColumnLike) -> Column:
    """Collapse consecutive line breaks and ASCII spaces into one space, then trim."""
    return trim(F.regexp_replace(text, r"[\r\n ]+", " "))


def collapse_white_space(text: ColumnLike) -> Column:
    """Collapse consecutive whitespace into one space, then trim."""
    return _collapse_runs(text, SPACE_CLASS)


def collapse_controls(text: ColumnLike) -> Column:
    """Like :func:`collapse_white_space`, but also treat ASCII control characters as whitespace."""
    return _collapse_runs(text, SPACE_CLASS + r"\x00-\x1f\x7f")


def export_text(text: ColumnLike) -> Column:
    """Format free text for a spreadsheet cell: single line, no bullets, never null."""
    return fill_null(F.replace(collapse_white_space(text), F.lit("•")), "")


def delimiter_safe(text: ColumnLike) -> Column:
    """Sanitize text for an unquoted ';'-delimited record. Null becomes ''."""
    for unsafe, replacement in {";": ",", "\r": " ", "\n": " ", '"': "'"}.items():
        text = F.replace(text, F.lit(unsafe), F.lit(replacement))
    return fill_null(trim(text), "")


def warehouse_text(text: ColumnLike) -> Column:
    """Normalize a value for a non-nullable text column.

    Strips list punctuation and a trailing '.0'. Missing values and any value containing 'nan'
    become '0'; downstream consumers rely on this behavior.
    """
    cleaned = F.regexp_replace(trim(F.translate(text, "[]'", "")), r"\.0\z", "")
    return F.regexp_replace(fill_null(cleaned, ""), r"(?s)\A(?:.*?nan.*)?\z", "0")


def unbracket(text: ColumnLike) -> Column:
    """Strip at most one leading '[' and one trailing ']'."""
    return F.regexp_replace(text, r"\A\[|\]\z", "")


def split_comma_list(text: ColumnLike) -> Column:
    """Split on commas and trim each element, keeping empty elements."""
    return F.transform(F.split(text, ","), trim)


def bracketed_labels(text: ColumnLike) -> Column:
    """Parse a value like '[a, b]' into an array of labels, or null for ``EMPTY_LABEL_TOKENS``."""
    labels = F.array_remove(split_comma_list(unbracket(text)), "")
    return F.when(~trim(text).isin(*EMPTY_LABEL_TOKENS), labels)


def prefixed_ids(text: ColumnLike, prefix: str) -> Column:
    """Parse comma-separated IDs, prepending ``prefix`` where it is missing."""
    ids = F.array_remove(split_comma_list(text), "")
    return F.transform(
        ids,
        lambda id_: F.when(id_.startswith(prefix), id_).otherwise(
            F.concat(F.lit(prefix), id_)
        ),
    )


def last_segment(text: ColumnLike, separator: str) -> Column:
    """Return the substring after the last separator, or the whole text if there is none."""
    return F.substring_index(text, separator, -1)


def contains_any(text: ColumnLike, words: Sequence[str]) -> Column:
    """Check whether the text contains any of ``words``, ignoring case."""
    return F.rlike(
        F.lower(text), F.lit("|".join(rf"\Q{word.lower()}\E" for word in words))
    )


def digits_only(text: ColumnLike) -> Column:
    """Keep only ASCII digits, e.g. to compare phone numbers."""
    return F.regexp_replace(text, "[^0-9]+", "")


def tax_id(text: ColumnLike) -> Column:
    """Strip dots and hyphens from a tax ID, returning '' if any non-digits remain."""
    cleaned = F.translate(trim(text), ".-", "")
    return fill_null(F.regexp_extract(cleaned, r"\A[0-9]+\z", 0), "")


def flag_to_int(text: ColumnLike) -> Column:
    """Return 1 for ``TRUE_TOKENS`` and 0 for anything else, including null."""
    return F.when(as_column(text).isin(*TRUE_TOKENS), 1).otherwise(0)


def _starts_with_visible_ascii(text: ColumnLike) -> Column:
    """Return true only if the first character is visible ASCII. Much cheaper than a regex."""
    return as_column(text).between("!", "~")


def _collapse_runs(text: ColumnLike, char_class: str) -> Column:
    # Skip single ASCII spaces: they are by far the most common case and need no replacement.
    pattern = f"[{char_class}](?:[{char_class}]+|(?<! ))"
    return F.trim(F.regexp_replace(text, pattern, " "))
