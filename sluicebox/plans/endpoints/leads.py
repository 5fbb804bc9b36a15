"""Load leads from the sales CRMs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.flatten import FlattenStyle
from sluicebox.functions.numbers import MONEY_KEYWORDS, decimal_text, money
from sluicebox.functions.text import contains_any, is_filled, warehouse_text
from sluicebox.operators import wide
from sluicebox.operators.columns import map_columns
from sluicebox.operators.documents import TEXT
from sluicebox.sinks.output import Output, raw_table_name
from sluicebox.sources.pages import read_pages, read_page_records, split_records
from sluicebox.storage import checkpoint, materialize

LEAD_SCALAR_FIELDS = ("idlead", "nome", "data_cad", "renda_familiar", "profissao")
# Nested object fields; the fixed-schema table keeps only each object's name.
LEAD_OBJECT_FIELDS = ("gestor", "corretor", "situacao")
ATTRIBUTES_ONLY_STYLE = FlattenStyle(only_member="attributes", max_depth=1)

_NAME_SCHEMA = {"nome": TEXT}
_LEAD_SCHEMA = {
    **dict.fromkeys(LEAD_SCALAR_FIELDS, TEXT),
    **dict.fromkeys(LEAD_OBJECT_FIELDS, _NAME_SCHEMA),
    "empreendimento": [_NAME_SCHEMA],
}


def lead_fixed_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "realty",
) -> DataFrame:
    """Overwrite the leads table, which has a fixed schema of non-null string columns.

    Dashboards depend on these exact columns, so new source fields are ignored. Nested objects are
    reduced to their names.
    """
    record = F.col("record")
    column_exprs = {
        **{name: record[name] for name in LEAD_SCALAR_FIELDS},
        **{name: record[name]["nome"] for name in LEAD_OBJECT_FIELDS},
        "empreendimento": F.array_join(record["empreendimento"]["nome"], ", "),
    }
    records_df = read_page_records(spark, data_dir, "leads", _LEAD_SCHEMA).withColumns(
        column_exprs
    )
    leads_df = records_df.select("page_id", "pos", "tenant", *column_exprs)
    cleaned_df = map_columns(leads_df, list(column_exprs), warehouse_text)
    return Output.open(spark, output_dir).publish(
        cleaned_df, raw_table_name(tool, "leads")
    )


def lead_attribute_money_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load custom lead attributes, parsing monetary attributes (detected by name) as numbers.

    Writes ``lead_attributes`` with a column per attribute; returns a row per lead and attribute.
    """
    records_df = read_page_records(
        spark, data_dir, "leads", style=ATTRIBUTES_ONLY_STYLE
    )
    leads_df = checkpoint(records_df.select("page_id", "pos", "cells"))
    attributes = wide.collect_distinct_names(leads_df, "cells.column_name")
    wide_df = wide.expand_map_to_columns(
        leads_df,
        cells.cells_to_map(parse_money_columns()),
        attributes,
        ["page_id", "pos"],
    )
    Output.open(spark, output_dir).csv(wide_df, "lead_attributes")

    cell = F.col("cell")
    is_money_column = F.col("is_money")
    return (
        wide.explode_cells(leads_df, "page_id", "pos")
        .withColumn("is_money", is_money(cell["column_name"]))
        .select(
            "page_id",
            "pos",
            F.col("column_name").alias("attribute"),
            is_money_column,
            F.when(is_money_column, _parse_amount(cell)).alias("amount"),
            F.when(~is_money_column, cells.as_text(cell)).alias("text_value"),
        )
    )


def lead_relational_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize leads into one table per array of objects, parsing money columns as numbers.

    Returns one row per written table and column, with a control total for each money column.
    """
    normalized_df = split_records(read_pages(spark, data_dir, "leads"), "leads")
    parsed_df = normalized_df.select(
        "tenant", "table_name", parse_money_columns().alias("cells")
    )
    rows_df = materialize(parsed_df.sortWithinPartitions("table_name"))
    Output.open(spark, output_dir).csv_per_table(rows_df, keep=["tenant"])

    cell = F.col("cell")
    is_money_column = is_money(F.col("column_name"))
    return (
        wide.explode_cells(rows_df, "table_name")
        .filter(is_filled(cell["text"]))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("filled"), F.sum(cells.as_number(cell)).alias("total"))
        .withColumns(
            {
                "total": F.when(is_money_column, F.col("total")),
                "is_money": is_money_column,
            }
        )
    )


def is_money(column_name: Column) -> Column:
    """Return whether a column name contains a money keyword."""
    return contains_any(column_name, MONEY_KEYWORDS)


def parse_money_columns(cells_column: str = "cells") -> Column:
    """Parse the money columns of a flattened record as numbers."""
    return cells.transform_cells(
        cells_column,
        lambda cell: is_money(cell["column_name"]),
        lambda cell: decimal_text(_parse_amount(cell)),
        json_type="number",
    )


def _parse_amount(cell: Column) -> Column:
    """Parse an amount from a JSON number or a Brazilian-format string; otherwise return null."""
    return F.coalesce(cells.as_number(cell), money(cells.text_if_type(cell, "string")))
