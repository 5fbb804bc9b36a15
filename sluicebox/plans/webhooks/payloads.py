"""Flatten webhook payloads with arbitrary, sender-defined schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.flatten import FlattenStyle, flatten_json
from sluicebox.operators import wide
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table, repartition_if_small
from sluicebox.storage import cached

# The array indexing conventions that downstream tables expect.
NUMBERING_DIALECTS = {
    "zero_based": FlattenStyle(first_index=0),
    "keep_empty": FlattenStyle(keep_empty_lists=True),
    "index_last": FlattenStyle(key=str.lower, index_after_key=True),
}
ONE_LEVEL_STYLE = FlattenStyle(lists="json", keep_empty_lists=True, max_depth=2)
LEAVES_AND_JSON_LISTS_STYLE = FlattenStyle(
    first_index=0, lists="both", keep_empty_lists=True
)


def payload_flatten_dialects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully flatten every payload using each of the three array indexing conventions.

    Only the 'keep_empty' dialect is computed eagerly and written as the wide CSV table
    ``payloads``. The returned DataFrame is lazy and parses each payload once for all three.
    """
    payloads = read_payloads(spark, data_dir)
    with cached(
        flatten_payloads(payloads, {"": NUMBERING_DIALECTS["keep_empty"]})
    ) as export_df:
        pivoted = wide.pivot_cells(export_df, keep=["event_id"])
        Output.open(spark, output_dir).csv(pivoted, "payloads")
    flattened = flatten_payloads(payloads, NUMBERING_DIALECTS)
    cell = F.col("cell")
    return wide.explode_cells(flattened, "event_id", "dialect").select(
        "event_id",
        "dialect",
        "column_name",
        cells.as_string_or_boolean_text(cell).alias("text_value"),
        cells.as_number(cell).alias("number_value"),
    )


def payload_shallow_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every payload one level, keeping deeper objects and all arrays as JSON strings.

    This keeps the set of columns small and stable regardless of array length.
    """
    flattened = flatten_payloads(
        read_payloads(spark, data_dir), {"one_level": ONE_LEVEL_STYLE}
    )
    cell = F.col("cell")
    return wide.explode_cells(flattened, "event_id").select(
        "event_id",
        "column_name",
        F.when(cells.has_type(cell, "null"), "")
        .otherwise(cells.as_string_or_boolean_text(cell))
        .alias("text_value"),
        cells.as_number(cell).alias("number_value"),
        cells.text_if_type(cell, "list", "object").alias("json_value"),
    )


def payload_full_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export payloads with one column per leaf value, plus a JSON column for each array.

    Spreadsheet users get scalar values, and programs can still read an array from ``<name>_json``
    without reassembling it. Writes the ``payloads_full`` table.
    """
    flattened = flatten_payloads(
        read_payloads(spark, data_dir), {"with_lists": LEAVES_AND_JSON_LISTS_STYLE}
    )
    with cached(flattened):
        pivoted = wide.pivot_cells(flattened, keep=["event_id"])
        return Output.open(spark, output_dir).table(pivoted, "payloads_full")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated event IDs and payloads. Redelivered events are exact duplicates."""
    events = read_table(spark, data_dir, "webhook_events").select("event_id", "payload")
    return repartition_if_small(events.distinct(), "event_id", scan=events)


def flatten_payloads(
    events: DataFrame, dialects: Mapping[str, FlattenStyle]
) -> DataFrame:
    """Return flattened ``cells`` per ``dialect`` for each event whose payload is a JSON object."""
    flattened = events.withColumn("forms", flatten_json("payload", *dialects.values()))
    return flattened.select(
        "event_id", F.posexplode("forms").alias("index", "cells")
    ).select(
        "event_id", F.get(F.lit(list(dialects)), "index").alias("dialect"), "cells"
    )
