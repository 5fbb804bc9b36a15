"""An append-only history table with schema evolution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.base import named
from sluicebox.functions.dates import utc_date
from sluicebox.functions.flatten import FlattenStyle
from sluicebox.functions.names import deduplicate_names
from sluicebox.operators import wide
from sluicebox.operators.columns import create_literal_df
from sluicebox.operators.filters import within_days
from sluicebox.sinks.incremental import BatchTable
from sluicebox.sinks.output import Output
from sluicebox.sources import pages
from sluicebox.storage import cached

TOP_LEVEL_STYLE = FlattenStyle(max_depth=1)
# Maps each result column to its source field.
PAYMENT_FIELDS = {
    "payment_id": "id",
    "status": "status",
    "qr_code_id": "qrCodeId",
    "postal_service": "postalService",
}

# ``json_members`` lists the fields whose column holds a JSON array or object rather than a scalar.
_METADATA_SCHEMA = (
    "page_id bigint, pos int, tenant string, run_month date, json_members array<string>"
)
_METADATA_COLUMNS = ["page_id", "pos", "tenant", "run_month", "json_members"]


def history_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each month's payments to the history table, with one column per top-level field.

    Each fetch month is processed as one run, oldest first. A run reads only the pages that landed
    since that month's last run, so nothing is appended twice. New fields are added as columns of
    ``payments_history`` and are null in older rows.
    """
    history = BatchTable(spark, Output.open(spark, output_dir).path("payments_history"))
    pages_df = pages.read_pages(spark, data_dir, "payments")
    for month, high_watermark, last_page_id in _find_pending_runs(
        pages_df, history.batches()
    ):
        month_end = (month + timedelta(31)).replace(day=1) - timedelta(1)
        is_new = within_days("fetched_at", month, month_end) & (
            F.col("page_id") <= last_page_id
        )
        if high_watermark is not None:
            is_new &= F.col("page_id") > high_watermark
        records_df = pages.records(
            pages_df.filter(is_new), ["payments"], style=TOP_LEVEL_STYLE
        )
        _append_batch(
            history, records_df.withColumn("run_month", F.lit(month)), last_page_id
        )

    history_df = (
        history.read()
        if history.batches()
        else create_literal_df(spark, [], _METADATA_SCHEMA)
    )
    payment_columns = (
        _get_scalar_field(history_df, field).alias(name)
        for name, field in PAYMENT_FIELDS.items()
    )
    return history_df.select("page_id", "pos", "tenant", "run_month", *payment_columns)


def _find_pending_runs(pages_df: DataFrame, batch_ids: list[int]) -> list[Row]:
    """Return the months with unprocessed pages. A batch's id is its highest page id."""
    page_id = F.col("page_id")
    months_df = pages_df.groupBy(
        F.trunc(utc_date("fetched_at"), "month").alias("month")
    ).agg(
        F.max(F.when(page_id.isin(batch_ids), page_id)).alias("stored_through"),
        F.max(page_id).alias("last_page_id"),
    )
    return sorted(
        run for run in months_df.collect() if run.stored_through != run.last_page_id
    )


def _append_batch(history: BatchTable, records_df: DataFrame, batch_id: int) -> None:
    """Append records with one column per field, reusing the column names of earlier batches."""
    nested_cells = F.filter(
        "cells", lambda cell: cells.has_type(cell, "list", "object")
    )
    annotated_df = records_df.withColumn("json_members", nested_cells["column_name"])
    with cached(
        annotated_df.select(*_METADATA_COLUMNS, cells.cells_to_map().alias("texts"))
    ) as batch_df:
        fields = wide.collect_distinct_names(batch_df, F.map_keys("texts"))
        existing_columns = history.read().columns if history.batches() else []
        column_by_field = dict(
            zip(fields, deduplicate_names(fields, _METADATA_COLUMNS, existing_columns))
        )
        history.append(
            wide.expand_map_to_columns(
                batch_df, "texts", fields, _METADATA_COLUMNS, column_by_field.get
            ),
            batch_id,
        )


def _get_scalar_field(history_df: DataFrame, field: str) -> Column:
    (column,) = deduplicate_names([field], _METADATA_COLUMNS, history_df.columns)
    if column not in history_df.columns:
        return F.lit(None).cast("string")
    return F.when(~F.array_contains("json_members", field), named(column))
