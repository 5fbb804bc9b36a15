"""Type-checked accessors for JSON values stored as VARIANT.

A plain cast would coerce the string "7" to a number and an object to text. These accessors
return null when the value does not have the expected JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.base import literal_map, fill_null

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")
_OTHER_SCALARS = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string"}


def as_variant(value: Column) -> Column:
    """Return the value unchanged, for fields whose type is checked later."""
    return value


def as_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string."""
    is_nested = F.schema_of_variant(value).endswith(">")
    return F.when(~is_nested, value.cast("string"))


def as_string(value: Column) -> Column:
    """Extract a JSON string."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin(*_NUMBER_TYPES), value.cast("double"))


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'list' or 'object', or null if missing."""
    # Detect objects and arrays with shallow casts to avoid inferring their full nested schema.
    scalar_type = fill_null(
        literal_map(_OTHER_SCALARS)[F.schema_of_variant(value)], "number"
    )
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<> >").isNotNull(), "list")
        .when(value.isNotNull(), scalar_type)
    )


def _cast_if_type(value: Column, type_name: str) -> Column:
    return F.when(F.schema_of_variant(value) == type_name, value.cast(type_name))
