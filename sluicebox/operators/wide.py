"""Build wide tables whose columns are discovered from the data.

Rows are represented as maps or arrays of cells and only pivoted at the end, so intermediate steps
do not depend on the schema. Only the list of column names is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.base import ColumnLike, as_column, named, string_schema
from sluicebox.functions.names import NameRule, deduplicate_names
from sluicebox.functions.text import is_filled

# Maximum column count. Wider tables are rejected because Spark's CSV reader cannot read them back.
WIDEST_TABLE = 20_000
MAX_TABLES = 10_000
# Placeholder used when no record has any fields, since a table needs at least one column.
EMPTY_RECORD = "_empty_record"


def validate_column_count(columns: int) -> None:
    """Raise ValueError if a table is too wide to write. Tables are never truncated or reshaped."""
    if columns > WIDEST_TABLE:
        raise ValueError(
            f"the table would have more than {WIDEST_TABLE} columns; "
            "keep its long lists whole, or split them off into child tables"
        )


def collect_columns(columns_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per column, enforcing the column limit."""
    rows = columns_df.limit(WIDEST_TABLE + 1).collect()
    validate_column_count(len(rows))
    return rows


def collect_names(columns_df: DataFrame) -> list[str]:
    """Collect the names in the first column of ``columns_df`` using :func:`collect_columns`."""
    return [row[0] for row in collect_columns(columns_df)]


def collect_distinct_names(df: DataFrame, names: ColumnLike) -> list[str]:
    """Collect the sorted, distinct names in an array column using :func:`collect_names`."""
    names_df = df.select(F.explode(names).alias("name"))
    return collect_names(names_df.distinct().orderBy("name"))


def count_rows_by_table(df: DataFrame, column: str) -> dict[str, int]:
    """Return the row count per table, where ``column`` holds each row's table name."""
    row_counts = dict(
        df.groupBy(column).count().orderBy(column).limit(MAX_TABLES + 1).collect()
    )
    if len(row_counts) > MAX_TABLES:
        raise ValueError(f"{column} names more than {MAX_TABLES} tables")
    return row_counts


def column_number() -> Column:
    """Return the 1-based sort position of ``column_name``, given one row per column."""
    return F.row_number().over(Window.orderBy("column_name"))


def expand_map_to_columns(
    df: DataFrame,
    map_column: ColumnLike,
    names: Sequence[str],
    keep: Sequence[str] = (),
    label: NameRule = str,
) -> DataFrame:
    """Select the ``keep`` columns and a string column from ``map_column`` for each of ``names``.

    Output columns are named ``label(name)``, with a suffix added to resolve name collisions.
    """
    validate_column_count(len(keep) + len(names))
    columns = list(map(named, keep))
    labels = list(map(label, names))
    if names:
        # Cast the whole map once; a lookup per column would scan the map each time.
        columns.append(
            F.inline(
                F.array(F.to_variant_object("_entries").cast(string_schema(names)))
            )
        )
    elif not keep:
        return df.select(F.lit("{}").alias(EMPTY_RECORD))
    wide_df = df.withColumn("_entries", as_column(map_column)).select(*columns)
    return wide_df.toDF(*keep, *deduplicate_names(labels, reserved=keep))


def pivot_map(
    df: DataFrame,
    map_column: ColumnLike,
    keep: Sequence[str] = (),
    label: NameRule = str,
) -> DataFrame:
    """Apply :func:`expand_map_to_columns` to all distinct map keys, in sorted order."""
    return expand_map_to_columns(
        df, map_column, collect_distinct_names(df, F.map_keys(map_column)), keep, label
    )


def pivot_cells(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pivot flattened records to one column per distinct name, sorted, including empty ones."""
    return expand_map_to_columns(
        records,
        cells.cells_to_map(),
        collect_distinct_names(records, "cells.column_name"),
        keep,
    )


def explode_cells(records: DataFrame, *keep: str) -> DataFrame:
    """Explode flattened records to one row per ``cell``, with ``position`` and ``column_name``."""
    # posexplode_outer stops Spark from adding a size filter that would recompute the cells.
    exploded = records.select(
        *keep, F.posexplode_outer("cells").alias("position", "cell")
    )
    return exploded.dropna(subset="position").withColumn(
        "column_name", F.col("cell.column_name")
    )


def profile_columns(
    records: DataFrame, by: Sequence[str] = (), **extra_conditions: Column
) -> DataFrame:
    """Profile flattened records in a single pass, returning one row per column.

    ``position`` is the column's minimum position in any record. The counts are ``present``
    (non-null), ``filled`` (non-blank), ``whole_numbers`` (integer-valued JSON numbers) and the
    number of cells matching each of ``extra_conditions``.
    """
    cell = F.col("cell")
    conditions = {
        "present": cell["text"].isNotNull(),
        "filled": is_filled(cell["text"]),
        "whole_numbers": cells.has_type(cell, "number") & cells.is_whole_number(cell),
        **extra_conditions,
    }
    return (
        explode_cells(records, *by)
        .groupBy(*by, "column_name")
        .agg(
            F.min("position").alias("position"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def profile_non_empty_columns(
    records: DataFrame, by: Sequence[str] = (), **extra_conditions: Column
) -> DataFrame:
    """Run :func:`profile_columns`, excluding columns that are blank in every record."""
    return profile_columns(records, by, **extra_conditions).filter(F.col("filled") > 0)


def build_wide_table(
    records: DataFrame,
    keep: Sequence[str] = (),
    columns: DataFrame | None = None,
    sort_by_name: bool = False,
) -> DataFrame:
    """Pivot flattened records into a wide table of string columns.

    ``columns`` is a profile of the columns to include, by default those with any non-blank value.
    They are ordered by position in the records unless ``sort_by_name`` is set. Columns containing
    only integer-valued JSON numbers are formatted as integers.
    """
    columns = profile_non_empty_columns(records) if columns is None else columns
    sort_keys = ["column_name"] if sort_by_name else ["position", "column_name"]
    profiles = collect_columns(columns.orderBy(*sort_keys))
    if int_columns := [
        row.column_name for row in profiles if row.whole_numbers == row.present
    ]:
        normalized = cells.transform_cells(
            "cells",
            lambda cell: cell["column_name"].isin(int_columns),
            _normalize_integer_text,
            "number",
        )
        records = records.withColumn("cells", normalized)
    return expand_map_to_columns(
        records, cells.cells_to_map(), [row.column_name for row in profiles], keep
    )


def _normalize_integer_text(cell: Column) -> Column:
    return F.coalesce(
        cell["text"].try_cast("decimal(38,0)").cast("string"), cell["text"]
    )
