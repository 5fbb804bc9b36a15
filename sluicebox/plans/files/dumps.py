"""Publish a database dump of multiple tab-separated tables, each with its own header."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.functions.names import deduplicate_names
from sluicebox.functions.text import is_filled, words_to_null
from sluicebox.operators import wide
from sluicebox.operators.columns import (
    with_pushdown_barrier,
    create_literal_df,
    unpivot_to_cells,
)
from sluicebox.session import configure, map_concurrently
from sluicebox.sinks.incremental import JOB_ERRORS
from sluicebox.sinks.output import (
    FAILED,
    SUCCEEDED,
    Output,
    gold_table_name,
    raw_table_name,
)
from sluicebox.sources.files import CsvFormat, read_dump
from sluicebox.storage import materialize

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    table_name string, column_name string, column_no int, gold_rows bigint, filled bigint,
    characters bigint"""


def publish_dump_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tool: str = "erp",
    tables: Sequence[str] = (),
) -> DataFrame:
    """Publish a folder with one tab-separated dump file per table as CSV, raw and gold tables."""
    return publish_dump(
        read_dump(configure(spark), source_dir), output_dir, tool, tables
    )


def publish_dump(
    dump: DataFrame,
    output_dir: str | None = None,
    tool: str = "erp",
    tables: Sequence[str] = (),
) -> DataFrame:
    """Convert each table of a dump, or only ``tables``, to CSV with a raw table and a gold copy.

    ``dump`` has one row per ``line``, with its ``table_name`` and ``position``. Blank lines are
    skipped, and a table's first line is its header. Empty and 'NULL' fields become null; other
    values are unchanged. A table fails if it is missing or a line has more fields than its header.
    The remaining tables are still published, and the report lists statuses and row counts.

    Returns summary statistics for the gold tables, one row per table and column.
    """
    out = Output.open(dump.sparkSession, output_dir)
    if tables:
        dump = dump.filter(F.col("table_name").isin(*tables))
    lines = materialize(dump.filter(is_filled("line")))
    first_lines = lines.groupBy("table_name").agg(
        F.min(F.struct("position", "line")).alias("header")
    )
    headers = materialize(first_lines)
    table_names = list(tables or wide.count_rows_by_table(headers, "table_name"))

    def publish_table(table: str) -> list[tuple]:
        try:
            table_filter = F.col("table_name") == table
            parsed_df = _parse_dump_table(
                lines.filter(table_filter), headers.filter(table_filter)
            )
            raw_df = out.publish_csv(
                parsed_df, raw_table_name(tool, table), CsvFormat(",")
            )
            return _summarize_columns(
                out.publish(raw_df, gold_table_name(tool, table)), table
            )
        except (*JOB_ERRORS, ValueError):
            log.exception("table %s failed", table)
            return []

    summaries = dict(
        zip(table_names, map_concurrently(out.spark, publish_table, table_names))
    )
    table_results = {
        table: (
            {"status": SUCCEEDED, "rows": column_stats[0][3]}
            if column_stats
            else {"status": FAILED}
        )
        for table, column_stats in summaries.items()
    }
    out.report(tool, success=all(summaries.values()), tables=table_results)
    summary_rows = [row for column_stats in summaries.values() for row in column_stats]
    return create_literal_df(out.spark, summary_rows, _SUMMARY_SCHEMA)


def _parse_dump_table(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Parse a table's data lines into the columns named by the single-row ``header`` DataFrame."""
    if (header_row := header.select("header.line").first()) is None:
        raise ValueError("the dump has no such table")
    column_names = deduplicate_names(header_row.line.split("\t"))
    wide.validate_column_count(len(column_names))

    data_lines = lines.filter(
        F.col("position") > header.select("header.position").scalar()
    )
    fields = F.col("fields")
    cleaned_fields = F.transform(
        fields, lambda field: words_to_null(field, ["", "NULL"])
    )
    field_count_error = F.raise_error("a line has more cells than its header")
    validated_fields = F.when(
        F.size(fields) <= len(column_names), cleaned_fields
    ).otherwise(field_count_error)
    parsed_df = with_pushdown_barrier(
        data_lines.select(F.split("line", "\t").alias("fields")),
        "fields",
        validated_fields,
    )
    return parsed_df.select(
        *(F.get(fields, i).alias(name) for i, name in enumerate(column_names))
    )


def _summarize_columns(gold_df: DataFrame, table: str) -> list[tuple]:
    totals = unpivot_to_cells(gold_df, gold_df.columns).groupBy("column_name")
    totals = totals.agg(
        F.count("*"), F.count("cell"), fill_null(F.sum(F.length("cell")), 0)
    )
    stats_by_column = {name: stats for name, *stats in totals.collect()}
    return [
        (table, name, column_no, *stats_by_column.get(name, (0, 0, 0)))
        for column_no, name in enumerate(gold_df.columns, 1)
    ]
