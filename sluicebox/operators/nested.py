"""Flatten DataFrames with a known nested schema, such as Parquet or inferred JSON."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from sluicebox.functions.base import ColumnLike, named
from sluicebox.functions.names import NameRule, camel_name, deduplicate_names
from sluicebox.operators.wide import validate_column_count


def explode_with_position(
    df: DataFrame, array: ColumnLike, name: str, pos: str = "pos"
) -> DataFrame:
    """Explode an array into one row per non-null element, with its 1-based position."""
    # posexplode_outer stops Spark from adding a size filter that would recompute the array.
    exploded = df.select("*", F.posexplode_outer(array).alias(pos, name))
    return exploded.filter(F.col(name).isNotNull()).withColumn(pos, F.col(pos) + 1)


def rename_fields(df: DataFrame, rule: NameRule = camel_name) -> DataFrame:
    """Apply a naming rule to the columns and to struct fields at any depth.

    Name collisions within a struct are resolved by adding a suffix.
    """
    schema = _rename_nested_fields(df.schema, rule)
    return df.select(
        *(
            named(old).cast(new.dataType).alias(new.name)
            for old, new in zip(df.columns, schema)
        )
    )


def flatten(
    df: DataFrame, first_index: int = 1, spread_lists: bool = True
) -> DataFrame:
    """Recursively flatten structs to ``<name>_<field>`` and arrays to ``<name>_<position>``.

    Each level of arrays needs one scan to find their lengths. If ``spread_lists`` is false, arrays
    are left intact and no scan is needed. On a name collision, the later column is kept.
    """
    nested_types = (StructType, ArrayType) if spread_lists else StructType
    while any(isinstance(field.dataType, nested_types) for field in df.schema):
        lengths = _max_array_lengths(df) if spread_lists else {}
        validate_column_count(sum(lengths.values()))
        columns = dict(
            part for field in df.schema for part in _parts(field, lengths, first_index)
        )
        validate_column_count(len(columns))
        df = df.select(*(value.alias(name) for name, value in columns.items()))
    return df


def _parts(
    field: StructField, lengths: dict[str, int], first_index: int
) -> Iterator[tuple[str, Column]]:
    name, value = field.name, named(field.name)
    if isinstance(field.dataType, StructType):
        yield from (
            (f"{name}_{subfield}", value[subfield]) for subfield in field.dataType.names
        )
    elif name not in lengths:
        yield name, value
    else:
        yield from (
            (f"{name}_{i + first_index}", F.get(value, i)) for i in range(lengths[name])
        )


def _max_array_lengths(df: DataFrame) -> dict[str, int]:
    arrays = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    lengths = (
        df.agg(*(F.max(F.array_size(named(name))) for name in arrays)).first()
        if arrays
        else ()
    )
    return {name: length or 0 for name, length in zip(arrays, lengths)}


def _rename_nested_fields(data_type: DataType, rule: NameRule) -> DataType:
    if isinstance(data_type, StructType):
        names = deduplicate_names(map(rule, data_type.names))
        types = (_rename_nested_fields(field.dataType, rule) for field in data_type)
        return StructType(list(map(StructField, names, types)))
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_nested_fields(data_type.elementType, rule))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, _rename_nested_fields(data_type.valueType, rule)
        )
    return data_type
