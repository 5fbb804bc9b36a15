"""Expressions for array columns. Null arrays are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, fill_null


def length(array: ColumnLike) -> Column:
    """Return the number of elements, including nulls."""
    return fill_null(F.array_size(array), 0)


def first(array: ColumnLike) -> Column:
    """Return the first element, or null if the array is empty."""
    return F.get(array, 0)


def find_by_field(structs: ColumnLike, field: str, value: object) -> Column:
    """Return the first struct whose ``field`` equals ``value``, or null."""
    position = F.array_position(as_column(structs)[field], value)
    return F.get(structs, position.cast("int") - 1)


def first_where(array: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null."""
    return first(F.filter(array, predicate))


def last_where(array: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the predicate, or null."""
    return F.try_element_at(F.filter(array, predicate), F.lit(-1))


def last_per_key(structs: ColumnLike, field: str) -> Column:
    """Deduplicate structs by ``field``, keeping the last occurrence and dropping null keys."""
    keys = F.array_distinct(F.array_compact(as_column(structs)[field]))
    return F.transform(keys, lambda key: find_by_field(F.reverse(structs), field, key))


def filter_non_empty(strings: ColumnLike) -> Column:
    """Remove nulls and empty strings from an array."""
    return F.filter(strings, lambda text: text != "")


def join_non_null(strings: ColumnLike, separator: str) -> Column:
    """Concatenate non-null strings in array order, returning '' if there are none."""
    return fill_null(F.array_join(strings, separator), "")


def total(numbers: ColumnLike) -> Column:
    """Sum a numeric array, treating nulls as 0."""
    array_sum = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + fill_null(x, 0.0))
    return fill_null(array_sum, 0.0)


def to_scalar_or_json(strings: ColumnLike) -> Column:
    """Return null for an empty array, the element if there is only one, or else a JSON array."""
    return F.when(F.array_size(strings) > 1, F.to_json(strings)).otherwise(
        first(strings)
    )


def group_values(entries: ColumnLike, key_field: str, value_field: str) -> Column:
    """Group an array of structs into a map from each non-null key to its values, in array order."""
    keys = F.array_distinct(
        F.array_compact(F.transform(entries, lambda entry: entry[key_field]))
    )

    def build_map_entry(key: Column) -> Column:
        return F.struct(
            key, F.filter(entries, lambda entry: entry[key_field] == key)[value_field]
        )

    return F.map_from_entries(F.transform(keys, build_map_entry))


def expand_to_columns(
    array: ColumnLike,
    column_fields: Mapping[str, str | None],
    count: int,
    start: int = 1,
) -> list[Column]:
    """Expand the first ``count`` elements into groups of columns named ``<name>_<position>``.

    ``column_fields`` maps each column name to a struct field, or to None for the whole element.
    """
    columns = []
    for index in range(count):
        element = F.get(array, index)
        for name, field in column_fields.items():
            value = element if field is None else element[field]
            columns.append(value.alias(f"{name}_{index + start}"))
    return columns
