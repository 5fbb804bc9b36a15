"""JSON parsing and serialization that preserve number formatting and key order."""

from __future__ import annotations

import ast
import json
import re
import sys
import warnings
from collections.abc import Callable
from copy import copy
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column

from sluicebox.functions.base import ColumnLike
from sluicebox.functions.batches import map_distinct

_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_LONE_SURROGATE = re.compile(
    r"(?i)(\\\\|\\ud[89ab]..\\ud[c-f]..)|\\ud[89a-f][0-9a-f]{2}"
)


class RawJson(str):
    """A raw JSON fragment, such as a number in its original format."""

    __slots__ = ()


def make_json_parser() -> Callable[[str | None], object]:
    """Create a strict parser that returns numbers as :class:`RawJson` and None for invalid JSON."""
    decoder = json.JSONDecoder(
        parse_int=RawJson,
        parse_float=RawJson,
        parse_constant=_reject_constant,
        object_pairs_hook=_deduplicate_keys,
    )

    def parse(text: str | None) -> object:
        if text is None:
            return None
        if _SURROGATE_ESCAPE.search(text):
            # Lone surrogates cannot be encoded as UTF-8. Replace them with '?', as Spark does.
            text = _LONE_SURROGATE.sub(lambda match: match[1] or "?", text)
        try:
            return _decode_deeply_nested(decoder, text)
        except ValueError:
            return None

    return parse


def scalar_text(value: object) -> str | None:
    """Return the original text of a parsed string, number or boolean, or None for other values."""
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if isinstance(value, str) else None


def to_json(value: object) -> str:
    """Serialize a parsed value as compact JSON, without the depth limit of ``json.dumps``."""
    fragments = []
    stack = [value]
    comma = RawJson(",")
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            contents = [
                part for key in item for part in (comma, key, RawJson(":"), item[key])
            ]
            stack += [RawJson("}"), *reversed(contents[1:]), RawJson("{")]
        elif isinstance(item, list):
            contents = [part for element in item for part in (comma, element)]
            stack += [RawJson("]"), *reversed(contents[1:]), RawJson("[")]
        else:
            fragments.append(
                item if type(item) is RawJson else json.dumps(item, ensure_ascii=False)
            )
    return "".join(fragments)


def literal_to_json(text: ColumnLike) -> Column:
    """Convert Python literals such as ``{'on': True}`` to JSON.

    Valid JSON and unparseable strings are returned unchanged.
    """
    return map_distinct(_literal_to_json, pa.string(), text)


def _literal_to_json(text: str) -> str:
    if make_json_parser()(text) is not None:
        return text
    try:
        with warnings.catch_warnings(action="ignore"):
            return json.dumps(ast.literal_eval(text))
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return text


def _decode_deeply_nested(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON, falling back to the pure-Python scanner for deeply nested input.

    The C scanner fails at a few thousand levels; the Python one only needs a higher recursion limit.
    """
    try:
        return decoder.decode(text)
    except RecursionError:
        fallback_decoder = copy(decoder)
        original_limit = sys.getrecursionlimit()
    fallback_decoder.scan_once = py_make_scanner(fallback_decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return fallback_decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict that keeps the value and position of each key's last occurrence."""
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members
