"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or dotted field path to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE expression that returns the value of the first true (condition, value) pair."""
    (condition, value), *rest = cases
    expr = F.when(condition, value)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def fill_null(value: ColumnLike, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def literal_map(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a map literal from a small dictionary. Looking up a missing key returns null."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type} >")


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])
