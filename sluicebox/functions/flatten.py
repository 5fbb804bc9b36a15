"""Flatten JSON records with an unknown schema into named cells.

This step runs in Python because it needs recursion and the original key order (name collisions keep
the last value), and Spark's JSON functions support neither. It only converts a record to an array of
:mod:`~sluicebox.functions.cells`; column discovery, type inference and writes run in Spark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from sluicebox.functions.base import ColumnLike
from sluicebox.functions.batches import map_rows
from sluicebox.functions.cells import CELLS_TYPE
from sluicebox.functions.json_text import (
    RawJson,
    make_json_parser,
    scalar_text,
    to_json,
)

LIST_MODES = ("columns", "json", "both", "objects")

Cell = tuple[str, str | None, str]
Members = Iterator[tuple[str, object]]

_CACHE_SIZE = 16_384
_LINE_BREAK = re.compile(r"\r\n?|\n")


@dataclass(frozen=True)
class FlattenStyle:
    """Options for flattening a source's nested fields into named columns.

    Attributes:
        key: Naming function applied to every key.
        first_index: Index assigned to the first element of a list.
        index_after_key: Name fields of objects in a list ``items_name_1``, not ``items_1_name``.
        lists: 'columns' expands a list into indexed columns, 'json' serializes it, 'both' expands
            it and adds ``<name>_json``, and 'objects' expands only lists that contain an object.
        keep_empty_lists: Emit a null cell for an empty list instead of omitting it.
        max_depth: Depth at which nested values are serialized as JSON instead of flattened.
        single_line: Replace line breaks in top-level strings with spaces.
        embedded_json: Parse and flatten top-level strings that contain a JSON object or list.
        only_member: Flatten the object under this key instead of the whole record.
    """

    key: Callable[[str], str] = str
    first_index: int = 1
    index_after_key: bool = False
    lists: str = "columns"
    keep_empty_lists: bool = False
    max_depth: float = math.inf
    single_line: bool = False
    embedded_json: bool = False
    only_member: str | None = None

    def __post_init__(self) -> None:
        if self.lists not in LIST_MODES:
            raise ValueError(f"lists must be one of {LIST_MODES}, not {self.lists!r}")


class _UnflattenedList(list):
    """Marker type for a list that is serialized into a single cell."""


class Flattener:
    """Flatten parsed records into cells. Column names are cached, so use one instance per batch."""

    def __init__(self, style: FlattenStyle):
        self._style = style
        self._parse = make_json_parser()
        self._rename = lru_cache(_CACHE_SIZE)(style.key)
        self._names = lru_cache(_CACHE_SIZE)(self._column_names)

    def __call__(self, record: object) -> list[Cell] | None:
        """Flatten a JSON object into cells. Return None for any other value."""
        style = self._style
        if style.only_member and type(record) is dict:
            record = record.get(style.only_member)
        if type(record) is not dict:
            return None
        if style.embedded_json:
            record = {key: self._opened(value) for key, value in record.items()}

        cells, stack = {}, [self._object("", record)]
        while stack:
            for name, value in stack[-1]:
                value_type = type(value)
                if value_type is str:
                    if (
                        ("\n" in value or "\r" in value)
                        and style.single_line
                        and len(stack) == 1
                    ):
                        value = _LINE_BREAK.sub(" ", value)
                    cells[name] = name, value, "string"
                elif value_type is RawJson:
                    cells[name] = name, value, "number"
                elif value is None:
                    cells[name] = name, None, "null"
                elif value_type is bool:
                    cells[name] = name, scalar_text(value), "boolean"
                elif value_type is _UnflattenedList or len(stack) >= style.max_depth:
                    cells[name] = (
                        name,
                        to_json(value),
                        "object" if value_type is dict else "list",
                    )
                elif value_type is dict:
                    stack.append(self._object(f"{name}_", value))
                    break
                else:
                    stack.append(self._list(name, value))
                    break
            else:
                stack.pop()
        return list(cells.values())

    def _opened(self, value: object) -> object:
        parsed = (
            self._parse(value)
            if type(value) is str and value.startswith(("{", "["))
            else None
        )
        return value if parsed is None else parsed

    def _column_names(self, prefix: str, suffix: str, *keys: str) -> list[str]:
        return [prefix + self._rename(key) + suffix for key in keys]

    def _object(self, prefix: str, members: dict, suffix: str = "") -> Members:
        return zip(self._names(prefix, suffix, *members), members.values())

    def _list(self, name: str, items: list) -> Members:
        style = self._style
        if not items and style.keep_empty_lists:
            yield name, None
        elif style.lists == "json" or (
            style.lists == "objects" and dict not in map(type, items)
        ):
            yield name, _UnflattenedList(items)
        else:
            for index, item in enumerate(items, style.first_index):
                if style.index_after_key and type(item) is dict:
                    yield from self._object(f"{name}_", item, f"_{index}")
                else:
                    yield f"{name}_{index}", item
            if style.lists == "both":
                yield f"{name}_json", _UnflattenedList(items)


def flatten_json(text: ColumnLike, *styles: FlattenStyle) -> Column:
    """Flatten a JSON object into one array of cells per style. Return null for any other input."""

    def make_row_flattener() -> Callable:
        parse = make_json_parser()
        flatteners = [Flattener(style) for style in styles]

        def flatten_row(value: str | None) -> list | None:
            record = parse(value)
            return (
                [flatten(record) for flatten in flatteners]
                if type(record) is dict
                else None
            )

        return flatten_row

    return map_rows(make_row_flattener, pa.list_(CELLS_TYPE), text)
