"""Normalize cards from the workflow tool into a small star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.operators.columns import columns_except, union_tagged
from sluicebox.operators.documents import STRING, TEXT
from sluicebox.operators.nested import explode_with_position
from sluicebox.session import map_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources.pages import read_page_records
from sluicebox.storage import materialize

# Maps each table's fixed CSV columns (after card_id) to the corresponding result columns.
CARD_TABLES = {
    "cards": {"title": "item_value", "phase_id": "item_id", "phase_name": "item_name"},
    "card_assignees": {"assignee_id": "item_id", "assignee_name": "item_name"},
    "card_labels": {"label_id": "item_id", "label_name": "item_name"},
    "card_fields": {
        "field_id": "item_id",
        "field_name": "item_name",
        "native_value": "item_value",
        "array_value": "array_value",
    },
}

_ID_NAME_SCHEMA = {"id": TEXT, "name": TEXT}
_LIST_FIELDS = {
    "assignees": [_ID_NAME_SCHEMA],
    "labels": [_ID_NAME_SCHEMA],
    "fields": [{**_ID_NAME_SCHEMA, "native_value": TEXT, "array_value": [STRING]}],
}
_CARD_SCHEMA = {
    "id": TEXT,
    "title": TEXT,
    "current_phase": _ID_NAME_SCHEMA,
    **_LIST_FIELDS,
}


def card_star_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split workflow cards into a header table and assignee, label and field tables.

    The four CSV tables have fixed headers, even if they are empty or the source adds fields.
    Returns the union of all four in a common schema, tagged with ``table_name``.
    """
    out = Output.open(spark, output_dir)
    records = read_page_records(spark, data_dir, "cards", _CARD_SCHEMA)
    cards = materialize(records.select("page_id", "pos", "record.*"))
    phases = cards.withColumns({"item": F.col("current_phase"), "item_no": F.lit(0)})
    assignees, labels, fields = (
        explode_with_position(cards, name, "item", "item_no") for name in _LIST_FIELDS
    )
    array_value = arrays.join_non_null("item.array_value", "|")
    tables = {
        "cards": _select_common_columns(phases, F.col("title")),
        "card_assignees": _select_common_columns(assignees),
        "card_labels": _select_common_columns(labels),
        "card_fields": _select_common_columns(
            fields, F.col("item.native_value"), array_value
        ),
    }

    def write_table(name: str) -> None:
        column_mapping = CARD_TABLES[name]
        out.csv(
            tables[name]
            .select("card_id", *column_mapping.values())
            .toDF("card_id", *column_mapping),
            name,
        )

    map_concurrently(spark, write_table, tables)
    combined = union_tagged(tables, "table_name")
    leading_columns = ["page_id", "pos", "table_name"]
    return combined.select(
        *leading_columns, *columns_except(combined, *leading_columns)
    )


def _select_common_columns(
    items: DataFrame, value: Column | None = None, array_value: Column | None = None
) -> DataFrame:
    return items.select(
        "page_id",
        "pos",
        "item_no",
        F.col("id").alias("card_id"),
        F.col("item.id").alias("item_id"),
        F.col("item.name").alias("item_name"),
        F.lit(value).cast("string").alias("item_value"),
        F.lit(array_value).cast("string").alias("array_value"),
    )
