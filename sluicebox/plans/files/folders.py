"""Merge a folder of files, each with its own header, into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.numbers import WHOLE_DECIMAL
from sluicebox.functions.text import is_filled, matches
from sluicebox.operators import wide
from sluicebox.operators.columns import create_literal_df
from sluicebox.operators.inference import infer_types
from sluicebox.session import map_concurrently
from sluicebox.sinks.output import Output, gold_table_name, raw_table_name
from sluicebox.sources import delimited
from sluicebox.sources.files import read_csv
from sluicebox.sources.tables import read_table, repartition_if_small
from sluicebox.storage import cached, checkpoint

_REGISTERED_SCHEMA = """
    folder string, gold_table string, file_count bigint, gold_columns int, gold_rows bigint"""


def chunk_files_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = "reservas",
) -> DataFrame:
    """Merge chunk files with differing headers into one table with sorted, non-empty columns.

    Strips the '.0' suffix in columns that contain only integers. Returns one row per column.
    """
    out = Output.open(spark, output_dir)
    with cached(delimited.read_folder(spark, data_dir, folder)) as files:
        records = delimited.map_fields_to_header(files)
        row_count = records.count()
        profile_df = out.table(_profile_non_empty_columns(files), f"{folder}_columns")
        is_integer = (F.col("whole") == row_count).alias("is_integer")
        header = profile_df.orderBy("column_name").select("column_name", is_integer)
        integer_flags = dict(wide.collect_columns(header))
        integer_columns = [name for name, flag in integer_flags.items() if flag]

        def format_value(name: Column, text: Column) -> Column:
            return F.when(
                name.isin(integer_columns), F.substring_index(text, ".", 1)
            ).otherwise(text)

        merged_df = wide.expand_map_to_columns(
            records, F.transform_values("values", format_value), list(integer_flags)
        )
        out.csv(merged_df, folder)
    return profile_df.select(
        "column_name",
        wide.column_number().alias("column_no"),
        "file_count",
        F.lit(row_count).cast("bigint").alias("table_rows"),
        "filled",
        "min_text",
        "max_text",
        is_integer,
    )


def register_gold_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "erp",
    folders: Sequence[str] = (),
) -> DataFrame:
    """Register each landed folder, or only ``folders``, as an all-string raw table and a gold copy.

    A folder containing only empty files has no columns, so no tables are created for it.
    """
    out = Output.open(spark, output_dir)
    landed_df = read_table(spark, data_dir, "landed_files")
    if folders:
        landed_df = landed_df.filter(F.col("folder").isin(*folders))

    file_counts = wide.count_rows_by_table(landed_df, "folder")
    sorted_df = repartition_if_small(landed_df, "file_id").sortWithinPartitions(
        "folder"
    )
    with cached(delimited.parse_files(sorted_df)) as files:
        headers = checkpoint(_get_header_positions(files))

        def register_folder(folder: str) -> tuple:
            folder_filter = F.col("folder") == folder
            gold_name = gold_table_name(tool, folder)
            columns = _collect_in_header_order(headers.filter(folder_filter))
            if not columns:
                return folder, gold_name, file_counts[folder], 0, 0
            merged_df = wide.expand_map_to_columns(
                delimited.map_fields_to_header(files.filter(folder_filter)),
                "values",
                columns,
            )
            gold_df = out.publish(
                out.publish_csv(merged_df, raw_table_name(tool, folder)), gold_name
            )
            return (
                folder,
                gold_name,
                file_counts[folder],
                len(gold_df.columns),
                gold_df.count(),
            )

        return create_literal_df(
            spark,
            map_concurrently(spark, register_folder, file_counts),
            _REGISTERED_SCHEMA,
        )


def csv_autodetect_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "erp",
    folder: str = "produtos",
) -> DataFrame:
    """Overwrite a folder's table, using Spark's CSV schema inference for the column types.

    The files are first aligned to a common header. Inference scans every record, so a column with
    an occasional text value stays a string and the value is preserved.
    """
    out = Output.open(spark, output_dir)
    files = delimited.read_folder(spark, data_dir, folder)
    columns = _collect_in_header_order(_get_header_positions(files))
    out.csv(
        wide.expand_map_to_columns(
            delimited.map_fields_to_header(files), "values", columns
        ),
        folder,
    )
    inferred_df = read_csv(spark, out.path(folder), detect_types=True)
    return out.publish(inferred_df, raw_table_name(tool, f"{folder}_detected"))


def landed_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a warehouse type for every column of every landed folder in a single pass.

    Writes ``column_types``, which can be used to declare a folder's schema.
    """
    files = delimited.parse_files(
        repartition_if_small(read_table(spark, data_dir, "landed_files"), "file_id")
    )
    cells = delimited.group_values_by_column(files).withColumn(
        "cell", F.explode("values")
    )
    types_df = infer_types(cells, by=["folder"]).drop("pattern")
    return Output.open(spark, output_dir).table(types_df, "column_types")


def _get_header_positions(files: DataFrame) -> DataFrame:
    """Return each folder's column names with their minimum header position across its files."""
    grouped_headers = delimited.explode_header_names(files).groupBy(
        "column_name", "folder"
    )
    return grouped_headers.agg(F.min("position").alias("position"))


def _collect_in_header_order(headers: DataFrame) -> list[str]:
    return wide.collect_names(headers.orderBy("position", "column_name"))


def _profile_non_empty_columns(files: DataFrame) -> DataFrame:
    """Profile non-empty columns, pre-aggregating per file to avoid sorting all cells."""
    filled_values = F.col("filled_values")
    integer_values = F.filter(filled_values, lambda text: matches(text, WHOLE_DECIMAL))
    file_stats = (
        delimited.group_values_by_column(files)
        .withColumn("filled_values", F.filter("values", is_filled))
        .select(
            "column_name",
            F.array_size(filled_values).alias("filled"),
            F.array_min(filled_values).alias("min_text"),
            F.array_max(filled_values).alias("max_text"),
            F.array_size(integer_values).alias("whole"),
        )
    )
    column_stats = file_stats.groupBy("column_name").agg(
        F.count("*").alias("file_count"),
        F.sum("filled").alias("filled"),
        F.min("min_text").alias("min_text"),
        F.max("max_text").alias("max_text"),
        F.sum("whole").alias("whole"),
    )
    return column_stats.filter(F.col("filled") > 0)
