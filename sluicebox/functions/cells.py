"""Expressions for the cells of flattened JSON records.

A flattened record is an array of cells. A cell is a struct of ``column_name``, ``text`` and
``json_type``. ``text`` holds the value in its original format (an id such as 7.50 keeps its
trailing zero), the JSON of an unflattened array or object, or null.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions import numbers
from sluicebox.functions.base import ColumnLike, as_column
from sluicebox.functions.text import matches

CELLS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["column_name", "text", "json_type"], pa.string()))
)


def make_cell(column_name: Column, text: Column, json_type: str = "string") -> Column:
    """Build a cell struct from its column name, text and JSON type."""
    return F.struct(
        column_name.alias("column_name"),
        text.alias("text"),
        F.lit(json_type).alias("json_type"),
    )


def has_type(cell: Column, *json_types: str) -> Column:
    """Check whether a cell has one of the given JSON types."""
    return cell["json_type"].isin(*json_types)


def text_if_type(cell: Column, *json_types: str) -> Column:
    """Return the cell's text if it has one of the given JSON types, otherwise null."""
    return F.when(has_type(cell, *json_types), cell["text"])


def as_text(cell: Column) -> Column:
    """Return the original text of a string, number or boolean cell."""
    return text_if_type(cell, "string", "number", "boolean")


def as_string_or_boolean_text(cell: Column) -> Column:
    """Return the text of a string cell, or 'true' or 'false' for a boolean cell."""
    return text_if_type(cell, "string", "boolean")


def as_number(cell: Column) -> Column:
    """Cast a JSON number cell to double."""
    return text_if_type(cell, "number").cast("double")


def is_whole_number(cell: Column) -> Column:
    """Check whether a cell holds a whole number, as a JSON number or a plain decimal string."""
    has_exponent = has_type(cell, "number") & cell["text"].rlike("[eE]")
    return matches(cell["text"], numbers.WHOLE_DECIMAL) | has_exponent & (
        as_number(cell) % 1 == 0
    )


def cells_to_map(cells: ColumnLike = "cells") -> Column:
    """Convert a record's cells to a map from column name to text."""
    cells = as_column(cells)
    return F.map_from_arrays(cells["column_name"], cells["text"])


def transform_cells(
    cells: ColumnLike,
    predicate: Callable[[Column], Column],
    func: Callable[[Column], Column],
    json_type: str = "string",
) -> Column:
    """Set the text to ``func(cell)`` and type to ``json_type`` in cells matching ``predicate``."""

    def transform_cell(cell: Column) -> Column:
        replacement = make_cell(cell["column_name"], func(cell), json_type)
        return F.when(predicate(cell), replacement).otherwise(cell)

    return F.transform(cells, transform_cell)


def transform_string_cells(
    cells: ColumnLike, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the text of every string cell in a record."""
    return transform_cells(
        cells, lambda cell: has_type(cell, "string"), lambda cell: func(cell["text"])
    )
