"""Normalize JSON keys and free-text labels into column names.

The naming rules are plain Python functions because they apply to schemas as well as data, and
because Spark has no Unicode decomposition. Use :func:`rename` to apply one to a column of labels.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike
from sluicebox.functions.batches import map_distinct
from sluicebox.functions.text import WHITE_SPACE

NameRule = Callable[[str], str]


def to_ascii(text: str) -> str:
    """Normalize to NFKD and drop non-ASCII characters: 'ação' becomes 'acao'."""
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


def slug(text: str) -> str:
    """Lowercase, strip accents, and join alphanumeric runs with '_'."""
    return _join_words(to_ascii(text.lower()))


def snake_key(key: str) -> str:
    """Slugify a JSON key, splitting camelCase if the key starts with a lowercase letter."""
    return slug(_split_camel(key))


def plain_name(label: str) -> str:
    """Slugify like :func:`slug`, but keep letters produced by decomposition (e.g. of '™')."""
    return slug(to_ascii(label))


def camel_name(label: str) -> str:
    """Strip outer quotes, split camelCase if it starts lowercase, and apply :func:`plain_name`."""
    return plain_name(_split_camel(label.strip("\"'")))


def pascal_name(label: str) -> str:
    """Convert PascalCase to snake_case, keeping acronyms: 'CPFTitular' becomes 'cpf_titular'."""
    return plain_name(re.sub("(?=[A-Z][a-z])", "_", label))


def digit_name(label: str) -> str:
    """Convert camelCase to snake_case, also splitting between a digit and an uppercase letter.

    Accented letters act as separators instead of being folded to ASCII.
    """
    return _join_words(re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", label).lower())


def squeezed_name(label: str) -> str:
    """Remove punctuation and replace whitespace with '_': 'E-mail 2' becomes 'email_2'."""
    cleaned = re.sub(f"[^a-z0-9_{WHITE_SPACE}]", "", to_ascii(label).lower())
    return re.sub(f"[{WHITE_SPACE}]+", "_", cleaned)


def compact_name(label: str) -> str:
    """Normalize like :func:`squeezed_name`, but keep the '_' for punctuation-only tokens."""
    joined = "_".join(unicodedata.normalize("NFD", label).lower().split())
    return re.sub("[^a-z0-9_]", "", joined)


def rename(label: ColumnLike, rule: NameRule) -> Column:
    """Apply a naming rule to a column of labels."""
    return map_distinct(rule, pa.string(), label)


def short_name(label: ColumnLike, max_length: int = 50) -> Column:
    """Strip a form label's trailing colons, replace spaces and hyphens with '_', and truncate."""
    return F.substring(
        F.translate(F.rtrim(label, F.lit(":")), " -", "__"), 1, max_length
    )


def digest(text: str) -> str:
    """Return the first eight hex digits of the string's SHA-256 hash."""
    return hashlib.sha256(text.encode()).hexdigest()[:8]


def add_hash_suffix(name: str) -> str:
    """Append a short, deterministic hash of the name."""
    return f"{name}_{digest(name)}"


def deduplicate_names(
    names: Iterable[str], reserved: Iterable[str] = (), established: Iterable[str] = ()
) -> list[str]:
    """Resolve case-insensitive collisions among distinct column names.

    A name gets a hash suffix if it is empty, ``reserved`` or differs from an earlier one only in
    case. ``established`` names, the existing columns of a stored table, are preserved.
    """
    reserved = {name.lower() for name in reserved}
    established = {name for name in established if name.lower() not in reserved}
    used_names = {"", *reserved, *map(str.lower, established)}
    result = []
    for name in names:
        while name not in established and name.lower() in used_names:
            name = add_hash_suffix(name)
        used_names.add(name.lower())
        result.append(name)
    return result


def table_identifier(name: str) -> str:
    """Sanitize a name for use as a directory and catalog identifier, preserving uniqueness."""
    if re.fullmatch("[a-z0-9][a-z0-9_]{0,99}", name):
        return name
    return f"{slug(name)[:80] or 'table'}_{digest(name)}"


def _split_camel(text: str) -> str:
    return re.sub("(?<=[a-z])(?=[A-Z])", "_", text) if "a" <= text[:1] <= "z" else text


def _join_words(text: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", text))
