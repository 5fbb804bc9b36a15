"""Extract declared fields from JSON strings using Spark expressions.

A *shape* declares the fields to read and mirrors the document structure::

    {"id": TEXT, "lead": {"score": NUMBER}, "tags": [STRING], "extras": MapOf(ANY)}

Missing values and type mismatches become null per element. This is why parsing uses VARIANT:
``from_json`` discards an entire array if one element has the wrong type. Keys are case-sensitive,
and the last occurrence of a duplicate key is used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions import variants
from sluicebox.functions.base import ColumnLike, as_column
from sluicebox.functions.batches import map_distinct
from sluicebox.functions.json_text import make_json_parser
from sluicebox.operators.columns import with_pushdown_barrier
from sluicebox.session import configure

TEXT = variants.as_text
STRING = variants.as_string
NUMBER = variants.as_number
INTEGER = variants.as_integer
BOOLEAN = variants.as_boolean
ANY = variants.as_variant


@dataclass(frozen=True)
class MapOf:
    """A JSON object with arbitrary keys, read as a map."""

    shape: Shape


@dataclass(frozen=True)
class OneOrMany:
    """A single value of ``shape`` or an array of such values, always read as an array."""

    shape: Shape


@dataclass(frozen=True)
class OptionalMember:
    """A field whose presence is tracked: null if missing, otherwise a struct with its ``value``."""

    shape: Shape


Reader = Callable[[Column], Column]
Shape = dict | list | MapOf | OneOrMany | OptionalMember | Reader

_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*:)"
_COLON = r"[ \t\r\n]*:[ \t\r\n]*"
_END_SENTINEL = "end of document"


def with_json(df: DataFrame, name: str, text: ColumnLike, shape: Shape) -> DataFrame:
    """Add a column with ``text`` parsed as ``shape``; null for invalid or mismatched JSON."""
    extracted = with_document(df, name, text, shape).withColumn(
        name, extract(name, shape)
    )
    return extracted.withColumn(name, decode(F.col(name), shape))


def with_document(
    df: DataFrame, name: str, text: ColumnLike, shape: Shape = ANY
) -> DataFrame:
    """Add a parsed JSON column to :func:`extract` ``shape`` from; null for invalid JSON.

    Spark ignores trailing content after the first value, so the text is wrapped in an array and
    followed by a sentinel. The sentinel is the second element only if the document is well-formed.

    Spark's parser also rejects valid JSON that exceeds its limits. Only rejected strings are
    revalidated in Python, and a valid one fails the job instead of being treated as malformed.
    """
    configure(df.sparkSession)
    wrapped = F.concat(
        F.lit("["), _quote_numbers(text, shape), F.lit(f',"{_END_SENTINEL}"]')
    )
    is_well_formed = F.try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    parsed = with_pushdown_barrier(df, name, F.try_parse_json(wrapped))
    rejected_text = F.when(F.col(name).isNull(), as_column(text))
    is_invalid = map_distinct(_confirm_invalid, pa.bool_(), rejected_text)
    return parsed.withColumn(
        name, F.when(is_invalid.isNull() & is_well_formed, F.col(name))
    )


def extract(document: ColumnLike, shape: Shape, path: Sequence[str] = ()) -> Column:
    """Extract ``path`` from a parsed document as ``shape``, keeping leaf values as VARIANT."""
    json_path = "$[0]" + "".join(f'["{key}"]' for key in path)
    return F.try_variant_get(document, json_path, _unparsed_type(shape))


def decode(value: Column, shape: Shape) -> Column:
    """Convert the leaves of an extracted value to the types declared in ``shape``."""
    match shape:
        case dict():
            return F.when(value.isNotNull(), decode_members(value, shape))
        case [inner]:
            return F.transform(value, lambda element: decode(element, inner))
        case MapOf(inner) if inner is ANY:
            return value
        case MapOf(inner):
            return F.transform_values(value, lambda _, member: decode(member, inner))
        case OneOrMany(inner):
            as_single, as_array = (
                value.try_cast(_unparsed_type(s)) for s in (inner, [inner])
            )
            return decode(F.coalesce(as_array, F.array(as_single)), [inner])
        case OptionalMember(inner):
            decoded = decode(value.try_cast(_unparsed_type(inner)), inner)
            return F.when(value.isNotNull(), F.struct(decoded.alias("value")))
    return shape(value)


def decode_members(value: Column, shape: dict) -> Column:
    """Like :func:`decode`, but assume a non-null object so Spark can prune unused fields."""
    return F.struct(
        *(decode(value[key], member).alias(key) for key, member in shape.items())
    )


def _confirm_invalid(text: str) -> bool:
    if make_json_parser()(text) is not None:
        raise ValueError(
            f"valid JSON of {len(text)} characters exceeds what Spark parses (1,000 levels, "
            "1,000 digits, 20 MB in a string); a flattening job can load it"
        )
    return True


def _unparsed_type(shape: Shape) -> str:
    match shape:
        case dict():
            members = (
                f"`{key}`: {_unparsed_type(member)}" for key, member in shape.items()
            )
            return f"struct<{', '.join(members)}>"
        case [inner]:
            return f"array<{_unparsed_type(inner)} >"
        case MapOf(inner):
            return f"map<string, {_unparsed_type(inner)} >"
    return "variant"


def _quote_numbers(text: ColumnLike, shape: Shape) -> Column:
    """Quote numbers that are read as TEXT, since VARIANT would normalize 7.50 to 7.5."""
    leaves = list(_iter_leaf_readers(shape))
    text_keys = {key for key, reader in leaves if reader is TEXT}
    other_keys = {key for key, reader in leaves if reader is not TEXT}
    if text_keys & other_keys or (None in text_keys and other_keys):
        raise ValueError(
            "a shape that has other readers too needs separate keys for TEXT"
        )
    if not text_keys:
        return as_column(text)
    if None in text_keys:
        return F.regexp_replace(
            text, rf'\G((?:[^"0-9-]+|{_STRING})*+)({_NUMBER})', '$1"$2"'
        )
    keys = "|".join(map(re.escape, sorted(text_keys)))
    return F.regexp_replace(text, f'"({keys})"{_COLON}({_NUMBER})', '"$1":"$2"')


def _iter_leaf_readers(
    shape: Shape, key: str | None = None
) -> Iterator[tuple[str | None, Reader]]:
    """Yield ``(key, reader)`` for each leaf; ``key`` is None unless directly under a fixed key."""
    match shape:
        case dict():
            for member_key, member in shape.items():
                yield from _iter_leaf_readers(member, member_key)
        case [inner] | MapOf(inner) | OneOrMany(inner):
            yield from _iter_leaf_readers(inner)
        case OptionalMember(inner):
            yield from _iter_leaf_readers(inner, key)
        case _:
            yield key, shape
