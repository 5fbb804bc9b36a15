"""Select, reorder, cast and reshape DataFrame columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sluicebox.functions import numbers
from sluicebox.functions.base import ColumnLike, named, fill_null
from sluicebox.functions.text import is_filled, trim

# Matches 'id' as a whole token in a column name, so 'cidade' does not match.
ID_COLUMN = "(?i)(?:^|_)id(?:_|$)"
# An ID column is cast to integer if this percentage of its values are whole numbers.
INTEGER_ID_PERCENT = 80


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names in order, omitting ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def with_pushdown_barrier(df: DataFrame, name: str, value: ColumnLike) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown so filters do not recompute ``value``."""
    return df.withColumn(name, F.explode(F.array(value)))


def unpivot_to_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and a string ``cell``.

    This lets one expression on ``cell`` process any number of columns in a single pass.
    """
    # Avoid unpivot: Spark generates code that does not compile when a large expression follows it.
    names = F.lit(list(columns)).cast("array<string>")
    values = F.array(*(named(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    cells = df.select(*id_columns, F.posexplode(values).alias("_index", "cell"))
    return cells.select(
        *id_columns, F.get(names, "_index").alias("column_name"), "cell"
    )


def map_columns(
    df: DataFrame, columns: Sequence[str], *rules: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``rules`` in sequence to multiple columns of the same type.

    Each rule appears in the query plan once. A copy per column would make a wide table's generated
    code too large for the JVM to compile.
    """
    if not columns:
        return df
    results = F.array(*map(named, columns))
    for rule in rules:
        results = _transform_array(results, rule)
    unpacked = {name: F.get("_results", index) for index, name in enumerate(columns)}
    return df.withColumn("_results", results).withColumns(unpacked).drop("_results")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as run metrics or settings, without a Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(typed))


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose name fully matches a regular expression."""
    return df.select(
        *(named(name) for name in df.columns if not re.fullmatch(pattern, name))
    )


def drop_empty_columns(df: DataFrame, blank_is_empty: bool = True) -> DataFrame:
    """Drop columns that are null or blank in every row. An empty DataFrame keeps all columns."""

    def has_value(name: str, data_type: str) -> Column:
        check_blank = blank_is_empty and data_type == "string"
        return F.bool_or(
            is_filled(named(name)) if check_blank else named(name).isNotNull()
        )

    has_values = df.agg(*(has_value(*column) for column in df.dtypes)).first()
    columns_to_keep = [
        name for name, flag in zip(df.columns, has_values) if flag is not False
    ]
    if not columns_to_keep:
        raise ValueError("every column is empty")
    return df.select(*map(named, columns_to_keep))


def narrow_to_integers(df: DataFrame, zero_filled: str | None = None) -> DataFrame:
    """Cast floating-point columns that contain only whole numbers to bigint.

    Nulls become 0 in integer columns whose name matches the ``zero_filled`` regex (see ID_COLUMN).
    """
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    casts = {name: named(name).try_cast("bigint") for name in float_columns}
    lossless_checks = (
        F.bool_and(named(name).eqNullSafe(casts[name])) for name in float_columns
    )
    results = df.agg(*lossless_checks).first() if float_columns else ()
    safe_casts = {
        name: casts[name] for name, lossless in zip(float_columns, results) if lossless
    }
    narrowed = df.withColumns(safe_casts)
    int_columns = (
        name for name, data_type in narrowed.dtypes if data_type in ("int", "bigint")
    )
    id_columns = [
        name for name in int_columns if zero_filled and re.search(zero_filled, name)
    ]
    return narrowed.withColumns(
        {name: fill_null(named(name), 0) for name in id_columns}
    )


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], zero_filled: Sequence[str] = ()
) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, and cast them to its Spark types.

    Missing columns and failed casts become null, or 0 in the ``zero_filled`` columns.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        value = named(name) if name in source_types else F.lit(None)
        if name not in zero_filled:
            return value.try_cast(data_type).alias(name)
        if source_types.get(name) == "string":
            value = numbers.floating(trim(value))
        return fill_null(value.try_cast(data_type), 0).cast(data_type).alias(name)

    return df.select(*(cast_column(*item) for item in schema.items()))


def reorder_columns(df: DataFrame, *leading: str) -> DataFrame:
    """Move the ``leading`` columns to the front and sort the rest by name."""
    return df.select(*map(named, [*leading, *sorted(columns_except(df, *leading))]))


def backfill_aliases(df: DataFrame, canonical: Sequence[str]) -> DataFrame:
    """Copy each missing canonical column from its alias without underscores, if present."""
    aliases = {
        name: name.replace("_", "") for name in canonical if name not in df.columns
    }
    return df.withColumns(
        {name: named(alias) for name, alias in aliases.items() if alias in df.columns}
    )


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by name, null-filling missing columns and writing each key to ``tag_col``."""
    combined, *rest = (
        table.withColumn(tag_col, F.lit(key)) for key, table in tables.items()
    )
    for table in rest:
        combined = combined.unionByName(table, allowMissingColumns=True)
    return combined


def _transform_array(values: Column, rule: Callable[[Column], Column]) -> Column:
    # The lambda stops Spark from passing the element index as a rule's optional second parameter.
    return F.transform(values, lambda value: rule(value))
