"""Normalize nested JSON records into parent and child tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.cells import CELLS_TYPE, make_cell
from sluicebox.functions.flatten import Flattener, FlattenStyle
from sluicebox.functions.json_text import RawJson, scalar_text
from sluicebox.functions.names import slug
from sluicebox.functions.text import is_filled

# The rows produced by one record, root first. ``parent_no`` is the parent's index in this list.
RELATIONAL_ROWS_TYPE = pa.list_(
    pa.struct(
        {
            "table_name": pa.string(),
            "positions": pa.list_(pa.int32()),
            "row_id": pa.string(),
            "parent_no": pa.int32(),
            "parent_column": pa.string(),
            "parent_row_id": pa.string(),
            "cells": CELLS_TYPE,
        }
    )
)


def table_rows(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode records into the rows of all parent and child tables.

    ``records`` must have ``page_id``, ``pos`` and a ``tree`` of RELATIONAL_ROWS_TYPE.

    Each output row has the ``keep`` columns; ``table_name``; ``row_path``, its path of array
    positions; the source ``row_id`` and ``parent_row_id``; and ``cells``, its flattened fields.
    The cells include an ``id`` and, for child rows, a ``<parent table>_id`` foreign key. Missing or
    blank source ids are replaced there by surrogate keys based on the row's position in its page.
    """

    def make_key_cell(column_name: Column, id_column: str, index_column: str) -> Column:
        surrogate_key = F.concat_ws("-", F.lit("row"), "page_id", "pos", index_column)
        source_key = F.when(is_filled(id_column), F.col(id_column))
        return make_cell(column_name, source_key.otherwise(surrogate_key))

    def is_non_key_cell(cell: Column) -> Column:
        name = cell["column_name"]
        return (name != "id") & ~name.eqNullSafe(F.col("parent_column"))

    primary_key = make_key_cell(F.lit("id"), "row_id", "row_no")
    foreign_key = make_key_cell(F.col("parent_column"), "parent_row_id", "parent_no")
    key_cells = F.when(F.col("row_no") == 0, F.array(primary_key)).otherwise(
        F.array(primary_key, foreign_key)
    )
    rows = records.select("*", F.posexplode("tree").alias("row_no", "_row")).select(
        "*", "_row.*"
    )
    return rows.select(
        *keep,
        "table_name",
        F.concat_ws(".", "pos", F.col("positions").cast("array<string>")).alias(
            "row_path"
        ),
        "row_id",
        "parent_row_id",
        F.concat(key_cells, F.filter("cells", is_non_key_cell)).alias("cells"),
    )


def make_record_splitter(
    style: FlattenStyle, root_table: str, id_field: str
) -> Callable[[object], list | None]:
    """Return a function that splits a parsed record into rows matching RELATIONAL_ROWS_TYPE.

    An array that contains an object, at any depth, is moved from its parent to the child table
    ``<parent table>_<array key>``. The root is identified by ``id_field`` and children by ``id``.
    """
    flatten = Flattener(style)
    get_foreign_key_name = cache(lambda table: f"{slug(table)}_id")

    def split_record(record: object) -> list[tuple] | None:
        if type(record) is not dict:
            return None
        rows = []
        # Breadth-first traversal: each row appends its children to the queue during iteration.
        queue = [
            (
                record,
                root_table,
                (),
                _extract_record_id(record, id_field),
                (None, None, None),
            )
        ]
        for row_index, (node, table, positions, row_id, parent_ref) in enumerate(queue):
            row_ref = (row_index, get_foreign_key_name(table), row_id)
            for field_name, subpath, child in _pop_child_records(node):
                suffix = field_name.lower().replace(" ", "_").replace("-", "_")
                child_id = scalar_text(child.get("id"))
                queue.append(
                    (child, f"{table}_{suffix}", positions + subpath, child_id, row_ref)
                )
            rows.append((table, positions, row_id, *parent_ref, flatten(node)))
        return rows

    return split_record


def _extract_record_id(record: dict, id_field: str) -> str | None:
    """Return the value of ``id_field``, falling back to ``id`` if it is missing, empty or 0.

    When ``id_field`` overrides a string ``id``, the original is copied in place to ``source_id``,
    unless that field already exists.
    """
    value = record.get(id_field)
    if (
        id_field == "id"
        or value in (None, "")
        or (type(value) is RawJson and float(value) == 0)
    ):
        return scalar_text(record.get("id"))
    if isinstance(record.get("id"), str):
        record.setdefault("source_id", record["id"])
    return scalar_text(value)


def _pop_child_records(record: dict) -> list[tuple[str, tuple[int, ...], dict]]:
    """Remove arrays of objects from ``record`` and return ``(key, positions, object)`` tuples."""
    children, containers = [], [(record, ())]
    for container, positions in containers:
        if type(container) is list:
            for position, item in enumerate(container, 1):
                if type(item) in (dict, list):
                    containers.append((item, (*positions, position)))
            continue
        for key, value in list(container.items()):
            if type(value) is list and dict in map(type, value):
                for position, item in enumerate(container.pop(key), 1):
                    if type(item) is dict:
                        children.append((key, (*positions, position), item))
            elif type(value) in (dict, list):
                containers.append((value, positions))
    return children
