"""Clean listing values. Columns remain strings so that unparseable values are preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import dates, numbers
from sluicebox.functions.text import NULL_TOKENS, matches, trim_cell
from sluicebox.operators.columns import map_columns, unpivot_to_cells
from sluicebox.operators.repair import repair_cell
from sluicebox.plans.listings.table import read_listings, get_source_columns
from sluicebox.sinks.output import Output
from sluicebox.storage import materialize

DATE_COLUMNS = ("data_cadastro", "data_entrega")
TIMESTAMP_COLUMNS = ("data_atualizacao", "data_publicacao", "data_visita")
# Minimum percentage of non-null values that must match to treat a column as day-first dates.
DAY_FIRST_THRESHOLD_PERCENT = 70


def date_text_repair(
    spark: SparkSession,
    data_dir: str,
    date_columns: Sequence[str] = DATE_COLUMNS,
    timestamp_columns: Sequence[str] = TIMESTAMP_COLUMNS,
) -> DataFrame:
    """Normalize day-first dates and slash-separated timestamps to ISO strings.

    Time zone suffixes are stripped without converting the time. Unmatched values are only trimmed.
    """
    trimmed = (
        trim_cell(name).alias(name) for name in (*date_columns, *timestamp_columns)
    )
    return (
        read_listings(spark, data_dir)
        .select("row_seq", *trimmed)
        .transform(map_columns, date_columns, dates.repair_date)
        .transform(map_columns, timestamp_columns, dates.repair_timestamp)
    )


def decimal_and_null_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace null tokens with nulls and round long decimals to six places in all source columns.

    Writes the cleaned ``listings`` table and returns a change log with one row per change.
    """
    listings = read_listings(spark, data_dir)
    columns = get_source_columns(listings)
    Output.open(spark, output_dir).table(
        map_columns(listings, columns, repair_cell), "listings"
    )

    cell = F.col("cell")
    is_null_token = cell.isin(*NULL_TOKENS)
    return (
        unpivot_to_cells(listings, columns, ["row_seq"])
        .filter(is_null_token | numbers.is_long_decimal(cell))
        .select(
            "row_seq",
            "column_name",
            F.when(is_null_token, "null_word").otherwise("decimal").alias("rule_name"),
            cell.alias("old_value"),
            repair_cell(cell).alias("new_value"),
        )
    )


def money_text_parse(
    spark: SparkSession, data_dir: str, column: str = "valor_venda"
) -> DataFrame:
    """Parse a column of Brazilian currency strings as numbers and flag ambiguous values.

    A value like '1500.00' is ``suspect`` because its dot is parsed as a thousands separator.
    """
    return read_listings(spark, data_dir).select(
        "row_seq",
        numbers.money(column).alias("amount"),
        numbers.money_is_suspect(column).alias("suspect"),
    )


def day_first_column_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each tenant's columns of mostly day-first dates and convert them to ISO strings.

    Detection is value-based, so no schema is required. Returns one row per non-null cell in the
    detected columns.
    """
    listings = read_listings(spark, data_dir)
    group_keys = ["tenant", "column_name"]
    cells = unpivot_to_cells(
        listings, get_source_columns(listings), ["row_seq", "tenant"]
    ).dropna(subset="cell")
    match_count = F.count_if(matches(trim_cell("cell"), dates.DAY_FIRST))
    is_date = (match_count * 100 >= F.count("*") * DAY_FIRST_THRESHOLD_PERCENT).alias(
        "is_date"
    )
    date_columns = materialize(
        cells.groupBy(*group_keys).agg(is_date).filter("is_date")
    )

    # Rescan only the columns that qualified for at least one tenant.
    names = [
        row.column_name
        for row in date_columns.select("column_name").distinct().collect()
    ]
    return (
        unpivot_to_cells(listings, names, ["row_seq", "tenant"])
        .dropna(subset="cell")
        .join(date_columns, group_keys, "left_semi")
        .withColumn("cell", trim_cell("cell"))
        .withColumn("new_value", dates.day_first_to_iso("cell"))
        .select("row_seq", "column_name", "tenant", "new_value")
    )
