"""Build the gold table from a task board export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike
from sluicebox.functions.dates import parse_long_english_date, format_unpadded_date
from sluicebox.functions.text import bracketed_labels, trim, unbracket
from sluicebox.operators.columns import columns_except
from sluicebox.sinks.output import Output, gold_table_name
from sluicebox.sources.tables import read_table, repartition_if_small
from sluicebox.storage import cached

# Maps each tool category to its source column.
TOOL_COLUMNS = {
    "Ferramentas_Principais": "tools",
    "Ferramentas_Suporte": "support_tools",
}
PLANNED_DATE_COLUMNS = ("due_date", "start_date")
# Timestamp columns that are truncated to dates.
TIMESTAMP_COLUMNS = ("date_created", "date_done")
# The dashboards expect a time on planned dates; the board has none, so append a fixed placeholder.
PLANNED_TIME = ", 12:13"
# Row index within the landed file.
SOURCE_ROW = "source_row"


def task_tools_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "board",
) -> DataFrame:
    """Publish tasks with normalized labels and dates, one row per task and tool, sorted by task.

    This grain lets a dashboard count tasks by tool. Tasks with no tools are dropped.
    """
    cleaned_df = read_tasks(spark, data_dir).select(
        "task_id",
        "tenant",
        "task_name",
        "status",
        *(trim(unbracket(name)).alias(name) for name in ("assignee", "products")),
        *(
            F.concat(_format_date(name), F.lit(PLANNED_TIME)).alias(name)
            for name in PLANNED_DATE_COLUMNS
        ),
        *(
            _format_date(F.substring_index(name, ",", 2)).alias(name)
            for name in TIMESTAMP_COLUMNS
        ),
        SOURCE_ROW,
        *(
            bracketed_labels(name).alias(category)
            for category, name in TOOL_COLUMNS.items()
        ),
    )
    # Cache because a global sort reads its input twice.
    with cached(cleaned_df) as tasks:
        task_tools = (
            tasks.unpivot(
                columns_except(tasks, *TOOL_COLUMNS), None, "label_kind", "tool"
            )
            .withColumn("tool", F.explode("tool"))
            # Use the source row as a tiebreaker so a skewed task can be split across partitions.
            .orderBy("task_id", "label_kind", "tool", SOURCE_ROW)
            .drop(SOURCE_ROW)
        )
        return Output.open(spark, output_dir).publish(
            task_tools, gold_table_name(tool, "task_tools")
        )


def read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed tasks, adding SOURCE_ROW since rows have no id, and repartition small inputs."""
    tasks = read_table(spark, data_dir, "task_rows")
    return repartition_if_small(
        tasks.withColumn(SOURCE_ROW, F.col("_metadata.row_index")), SOURCE_ROW
    )


def _format_date(text: ColumnLike) -> Column:
    return format_unpadded_date(parse_long_english_date(text))
