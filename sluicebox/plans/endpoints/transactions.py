"""Load billing transactions, whose timestamps arrive as epoch seconds, milliseconds or dates."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays, cells
from sluicebox.functions.base import fill_null
from sluicebox.functions.dates import EPOCH, ISO_DATE_OR_TIMESTAMP, epoch_to_text
from sluicebox.functions.flatten import FlattenStyle
from sluicebox.functions.names import digit_name
from sluicebox.functions.numbers import whole_number
from sluicebox.functions.text import matches
from sluicebox.operators import wide
from sluicebox.operators.columns import ID_COLUMN, INTEGER_ID_PERCENT
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.documents import TEXT
from sluicebox.sinks.output import Output
from sluicebox.sources.pages import read_page_records
from sluicebox.storage import cached, checkpoint

TIME_FIELDS = ("created_at", "confirmed_at", "expires_at")
# A column whose name contains one of these keywords may hold epoch timestamps.
TIME_KEYWORDS = ("date", "_at", "time")
MAX_RESULT_ITEMS = 3
INDEX_AFTER_KEY_STYLE = FlattenStyle(key=str.lower, index_after_key=True)
ZERO_BASED_STYLE = FlattenStyle(key=digit_name, first_index=0)

_LINEAGE_COLUMNS = ["page_id", "pos", "tenant"]
_TRANSACTION_SCHEMA = {
    "id": TEXT,
    "Status": TEXT,
    "items": [{"name": TEXT}],
    **dict.fromkeys(TIME_FIELDS, TEXT),
}


def billing_transaction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each tenant's transactions across overlapping pages and format epoch timestamps.

    A time column that already holds mostly dates is left unchanged. Writes all fields to the wide
    CSV table ``transactions``, reports the number of duplicates removed, and returns the main fields.
    """
    output = Output.open(spark, output_dir)
    records_df = read_page_records(
        spark, data_dir, "transactions", _TRANSACTION_SCHEMA, INDEX_AFTER_KEY_STYLE
    )
    transactions_df = records_df.select(*_LINEAGE_COLUMNS, "record.*", "cells")
    deduplicated_df = checkpoint(
        keep_first(
            transactions_df,
            ["id", "tenant"],
            ["page_id", "pos"],
            null_is_key=True,
            count_as="seen",
        )
    )
    stats = deduplicated_df.agg(
        F.count("*").alias("rows"),
        fill_null(F.sum(F.col("seen") - 1), 0).alias("repeats"),
        *(_is_mostly_dates(name).alias(name) for name in TIME_FIELDS),
    ).first()
    epoch_columns = [name for name in TIME_FIELDS if not stats[name]]

    formatted_cells = cells.transform_cells(
        "cells",
        lambda cell: cell["column_name"].isin(epoch_columns),
        lambda cell: epoch_to_text(cell["text"]),
    )
    flat_df = deduplicated_df.withColumn("cells", formatted_cells)
    profile_df = wide.profile_columns(flat_df).filter(F.col("present") > 0)
    output.csv(wide.build_wide_table(flat_df, ["tenant"], profile_df), "transactions")
    output.report("transactions", rows=stats.rows, removed_repeats=stats.repeats)
    return deduplicated_df.withColumns(
        {name: epoch_to_text(name) for name in epoch_columns}
    ).select(
        *_LINEAGE_COLUMNS,
        F.col("id").alias("transaction_id"),
        F.col("Status").alias("status"),
        *arrays.expand_to_columns("items", {"items_name": "name"}, MAX_RESULT_ITEMS),
        *TIME_FIELDS,
    )


def transaction_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = "timestamp",
) -> DataFrame:
    """Load all fetched transactions with integer ids and a formatted copy of each epoch column.

    This table is used for source reconciliation, so duplicates and original timestamps are kept. An
    id column is cast to bigint if at least 80% of its values are integers; the remaining values
    become null. ``layout`` sets the timestamp format: 'timestamp', 'iso' or 'day_first'. Writes the
    table ``transactions_archive``.
    """
    records_df = read_page_records(
        spark, data_dir, "transactions", style=ZERO_BASED_STYLE
    )
    text = F.col("cell.text")
    with cached(records_df.select(*_LINEAGE_COLUMNS, "cells")) as flat_df:
        type_checks = {
            "integers": whole_number(text).isNotNull(),
            "epochs": matches(text, EPOCH),
        }
        profile_df = checkpoint(wide.profile_non_empty_columns(flat_df, **type_checks))
        wide_df = wide.build_wide_table(flat_df, _LINEAGE_COLUMNS, profile_df)
        output_profile_df = profile_df.filter(
            F.col("column_name").isin(wide_df.columns[len(_LINEAGE_COLUMNS) :])
        )
        derived_columns = dict(
            pair
            for row in output_profile_df.collect()
            for pair in _derive_columns(row, layout)
        )
        output = Output.open(spark, output_dir)
        return output.table(
            wide_df.withColumns(derived_columns), "transactions_archive"
        )


def _derive_columns(profile: Row, layout: str) -> Iterator[tuple[str, Column]]:
    name = profile.column_name
    if (
        re.search(ID_COLUMN, name)
        and profile.integers * 100 >= profile.filled * INTEGER_ID_PERCENT
    ):
        yield name, whole_number(name)
    if (
        any(keyword in name for keyword in TIME_KEYWORDS)
        and profile.epochs * 2 > profile.filled
    ):
        yield f"{name}_readable", epoch_to_text(name, layout)


def _is_mostly_dates(column: str) -> Column:
    return F.count_if(matches(column, ISO_DATE_OR_TIMESTAMP)) * 2 > F.count(column)
