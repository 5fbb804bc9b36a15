"""Repair the values in string columns and cast them to their inferred types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sluicebox.functions import dates
from sluicebox.functions.base import ColumnLike, named
from sluicebox.functions.numbers import round_long_decimal
from sluicebox.functions.patterns import read_as
from sluicebox.functions.text import NULL_TOKENS, is_one_of, trim, words_to_null
from sluicebox.operators.columns import with_pushdown_barrier, map_columns

# A load is rejected if more than this many records do not match the schema.
MAX_BAD_RECORDS = 10
CAST_FAILURES_COLUMN = "misfits"

# These two types are inferred from format alone, so they are the only ones whose casts can fail.
_DATE_REPAIRS = {"DATE": dates.repair_date, "TIMESTAMP": dates.repair_timestamp}


def repair_cell(text: ColumnLike) -> Column:
    """Apply the type-independent repairs: convert null tokens to null and round long decimals."""
    return F.when(~is_one_of(text, NULL_TOKENS), round_long_decimal(text))


def repair_and_cast(
    df: DataFrame, types: Mapping[str, str], observation: Observation | None = None
) -> DataFrame:
    """Repair the columns and cast them to their inferred ``types``, dropping :func:`bad_rows`.

    In addition to :func:`repair_cell`, dates and timestamps are parsed day-first and their time
    zone is dropped. STRING values are not trimmed. ``observation`` records the ``bad_rows`` count
    while the valid rows are written.
    """
    validated = with_pushdown_barrier(
        _cast_dates_with_failures(df, types), "_fits", F.array_size("_misfits") == 0
    )
    if observation:
        validated = validated.observe(
            observation, F.count_if(~F.col("_fits")).alias("bad_rows")
        )
    valid = validated.filter("_fits")
    for type_name, columns in _group_columns_by_type(types).items():
        if type_name == "STRING":
            valid = map_columns(valid, columns, repair_cell)
        elif type_name not in _DATE_REPAIRS:
            repair = (
                repair_cell if type_name in ("FLOAT64", "NUMERIC") else words_to_null
            )
            valid = map_columns(
                valid, columns, repair, trim, partial(read_as, type_name=type_name)
            )
    return valid.select(*map(named, df.columns))


def bad_rows(
    df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and invalid values of rows that fail to cast.

    Invalid values, such as '2024-02-31', are listed in CAST_FAILURES_COLUMN. Only date and
    timestamp columns are checked.
    """
    validated = with_pushdown_barrier(
        _cast_dates_with_failures(df, types).select(*keep, "_misfits"),
        CAST_FAILURES_COLUMN,
        "_misfits",
    )
    return validated.filter(F.array_size(CAST_FAILURES_COLUMN) > 0).select(
        *keep, CAST_FAILURES_COLUMN
    )


def _cast_dates_with_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast date and timestamp columns, recording the repaired strings that fail to cast."""
    result = df.withColumn("_misfits", F.array().cast("array<string>"))
    for type_name, columns in _group_columns_by_type(types).items():
        if type_name in _DATE_REPAIRS:
            values = F.array(*map(named, columns))
            failed = F.zip_with(
                "_texts", values, lambda text, value: F.when(value.isNull(), text)
            )
            result = (
                map_columns(
                    result, columns, words_to_null, trim, _DATE_REPAIRS[type_name]
                )
                .withColumn("_texts", values)
                .transform(map_columns, columns, partial(read_as, type_name=type_name))
                .withColumn("_misfits", F.concat("_misfits", F.array_compact(failed)))
            )
    return result


def _group_columns_by_type(types: Mapping[str, str]) -> dict[str, list[str]]:
    columns_by_type = defaultdict(list)
    for name, type_name in types.items():
        columns_by_type[type_name].append(name)
    return columns_by_type
