"""Unquoted and fully quoted CSV exports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.text import delimiter_safe
from sluicebox.operators.columns import reorder_columns, map_columns
from sluicebox.plans.files.task_board import SOURCE_ROW, read_tasks
from sluicebox.sinks.output import Output
from sluicebox.sources.files import QUOTE_ALL, UNQUOTED
from sluicebox.sources.tables import read_table


def sanitized_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the task board as unquoted ';'-delimited CSV, replacing characters that break parsing.

    Intended for consumers that split lines without handling quotes. Writes ``tasks`` with a sorted
    header, and returns the main columns read back from the export.
    """
    tasks = read_tasks(spark, data_dir).drop(SOURCE_ROW)
    sanitized_df = map_columns(reorder_columns(tasks), tasks.columns, delimiter_safe)
    exported_df = Output.open(spark, output_dir).csv(sanitized_df, "tasks", UNQUOTED)
    return exported_df.select(
        "task_id", "tenant", "task_name", "assignee", "notes"
    ).fillna("")


def quote_all_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export contacts with every field quoted to preserve arbitrary text, and read them back.

    Nulls and empty strings are both read back as null.
    """
    contacts = read_table(spark, data_dir, "contacts").select(
        "row_seq", "contact_id", "tenant", "full_name", "cpf", "notes"
    )
    return Output.open(spark, output_dir).csv(contacts, "contacts", QUOTE_ALL)
