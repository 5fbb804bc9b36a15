"""Validate, clean and load landed delimited files."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import named
from sluicebox.functions.names import digest, deduplicate_names
from sluicebox.functions.numbers import plain_decimal
from sluicebox.functions.patterns import read_as
from sluicebox.functions.text import empty_to_null, single_line, words_to_null
from sluicebox.operators import wide
from sluicebox.operators.repair import MAX_BAD_RECORDS
from sluicebox.session import map_concurrently
from sluicebox.sinks.output import Output, raw_table_name
from sluicebox.sources import delimited
from sluicebox.sources.files import CsvFormat
from sluicebox.sources.tables import read_table, repartition_if_small
from sluicebox.storage import cached

RECEIPT_TYPES = {
    "id": "INT64",
    "cliente": "STRING",
    "valor": "FLOAT64",
    "vencimento": "DATE",
    "pago": "BOOLEAN",
}
DUMP_COLUMNS = ("id", "nome", "email", "criado_em")
TICKET_COLUMNS = ("id", "assunto", "descricao")

_LINEAGE_COLUMNS = ["file_id", "line_no"]


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed file for records whose field count differs from the header's.

    Such a record would shift its values into the wrong columns. Returns one row per file.
    """
    return build_validation_report(
        repartition_if_small(read_table(spark, data_dir, "landed_files"), "file_id")
    )


def tolerant_typed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "erp",
    folder: str = "recebimentos",
    types: Mapping[str, str] = RECEIPT_TYPES,
) -> DataFrame:
    """Load a folder's files into a typed raw table, applying a declared schema by position.

    Short records are padded with nulls. Records with extra fields or type mismatches are
    quarantined in ``bad_records``. A file with more than ten bad records is rejected entirely and
    listed in ``refused_files``.
    """
    out = Output.open(spark, output_dir)
    records = delimited.explode_data_records(
        delimited.read_folder(spark, data_dir, folder)
    )
    raw_fields = {
        name: empty_to_null(F.get("fields", index)) for index, name in enumerate(types)
    }
    typed_df = records.withColumns(
        {name: _cast_field(raw_fields[name], types[name]) for name in types}
    )
    is_bad = F.array_size("fields") > len(types)
    for name, text in raw_fields.items():
        is_bad |= F.col(name).isNull() & text.isNotNull()

    bad_fields = F.when(is_bad, F.col("fields")).alias("bad_fields")
    with cached(
        typed_df.select("file_id", "line_no", *types, bad_fields)
    ) as flagged_df:
        bad_records = out.table(
            flagged_df.select("file_id", "line_no", "bad_fields").dropna(),
            "bad_records",
        )
        files_over_limit = (
            bad_records.groupBy("file_id")
            .count()
            .filter(F.col("count") > MAX_BAD_RECORDS)
        )
        rejected_files = out.table(files_over_limit, "refused_files")
        valid_df = flagged_df.filter(F.col("bad_fields").isNull()).drop("bad_fields")
        accepted_df = valid_df.join(rejected_files, "file_id", "left_anti")
        return out.publish(accepted_df, raw_table_name(tool, f"{folder}_typed"))


def database_dump_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = DUMP_COLUMNS,
) -> DataFrame:
    """Convert tab-separated database dumps with 'NULL' markers to CSV, and read the output back.

    The dumps are unquoted, so quotes are added where needed. Files with the same header are merged
    into one table, listed in the ``dump`` report. Returns the leading fields of every record,
    aliased to ``columns``.
    """
    layout = replace(delimited.FOLDER_LAYOUTS["dump"], skip_blank_lines=True)
    files = delimited.read_folder(spark, data_dir, "dump", layout)
    cleaned_df = _with_clean_fields(
        files, lambda field: words_to_null(field, ["", "NULL"])
    )
    out = Output.open(spark, output_dir)
    return _write_by_header(cleaned_df, out, "dump", CsvFormat(","), columns)


def quoted_csv_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = "chamados",
    columns: Sequence[str] = TICKET_COLUMNS,
) -> DataFrame:
    """Rewrite files with multiline quoted fields so that every record is on one line.

    Line-based tools can then read the table, and Spark can split its large files. Files with the
    same header are merged into one table, listed in the folder's report. Returns the leading fields
    of every record, aliased to ``columns``.
    """
    files = delimited.read_folder(spark, data_dir, folder)
    cleaned_df = _with_clean_fields(
        files, lambda field: empty_to_null(single_line(field))
    )
    out = Output.open(spark, output_dir)
    return _write_by_header(
        cleaned_df, out, folder, CsvFormat(",", single_line=True), columns
    )


def build_validation_report(files: DataFrame) -> DataFrame:
    """Report records with too few or too many fields, one row per file, without a shuffle."""
    field_counts = F.transform("records", lambda record: F.array_size(record))
    field_counts_df = delimited.parse_files(files).select(
        "file_id", "folder", field_counts.alias("widths")
    )
    expected_count = arrays.first("widths")
    error_lines = F.transform(
        "widths", lambda count, index: F.when(count != expected_count, index + 1)
    )
    return field_counts_df.select(
        "file_id",
        "folder",
        F.coalesce(expected_count, F.lit(0)).alias("header_columns"),
        F.array_size("widths").cast("bigint").alias("total_lines"),
        _count_matching("widths", lambda count: count < expected_count).alias(
            "short_lines"
        ),
        _count_matching("widths", lambda count: count > expected_count).alias(
            "long_lines"
        ),
        F.array_compact(error_lines).cast("array<bigint>").alias("error_lines"),
        (F.array_size(F.array_distinct("widths")) == 1).alias("is_valid"),
    )


def _cast_field(text: Column, type_name: str) -> Column:
    # Amounts in these files never use scientific notation unless a spreadsheet corrupted them.
    return plain_decimal(text) if type_name == "FLOAT64" else read_as(text, type_name)


def _with_clean_fields(
    files: DataFrame, clean_field: Callable[[Column], Column]
) -> DataFrame:
    cleaned_records = F.transform(
        "records", lambda fields: F.transform(fields, clean_field)
    )
    return files.select("file_id", cleaned_records.alias("records"))


def _write_by_header(
    files: DataFrame,
    out: Output,
    folder: str,
    csv_format: CsvFormat,
    result_columns: Sequence[str],
) -> DataFrame:
    """Write one CSV table per distinct header, preserving all fields, and read the tables back.

    Each table has the header's columns, one column per extra field position, and the lineage
    columns. The table name ends in a hash of the header, so it is deterministic across runs.
    """
    header = F.transform(delimited.header(), lambda name: F.coalesce(name, F.lit("")))
    max_field_count = F.array_max(
        F.transform("records", lambda fields: F.array_size(fields))
    )
    files_with_header = files.withColumns({"header": header, "width": max_field_count})

    def select_result_columns(df: DataFrame, fields: Column) -> DataFrame:
        return df.select(
            *_LINEAGE_COLUMNS,
            *(F.get(fields, i).alias(name) for i, name in enumerate(result_columns)),
        )

    def write_table(table: Row) -> tuple[str, DataFrame]:
        wide.validate_column_count(table.width)
        extra_columns = (
            f"surplus_{n + 1}" for n in range(table.width - len(table.header))
        )
        column_names = deduplicate_names(
            [*table.header, *extra_columns], reserved=_LINEAGE_COLUMNS
        )
        records = delimited.explode_data_records(
            files_with_header.filter(F.col("header") == F.lit(table.header))
        )
        fields = (F.get("fields", i).alias(name) for i, name in enumerate(column_names))
        table_name = f"{folder}_{digest(json.dumps(table.header))}"
        written_df = out.csv(
            records.select(*fields, *_LINEAGE_COLUMNS), table_name, csv_format
        )
        return table_name, select_result_columns(
            written_df, F.array(*map(named, column_names[: len(result_columns)]))
        )

    with cached(files_with_header):
        headers = (
            files_with_header.dropna(subset="header")
            .groupBy("header")
            .agg(F.max("width").alias("width"))
        )
        tables = headers.take(wide.MAX_TABLES + 1)
        if len(tables) > wide.MAX_TABLES:
            raise ValueError(
                f"the files of {folder} have more than {wide.MAX_TABLES} headers"
            )
        written_tables = dict(map_concurrently(out.spark, write_table, tables))
    out.report(
        folder,
        tables={name: table.header for name, table in zip(written_tables, tables)},
    )
    empty_df = select_result_columns(
        delimited.explode_data_records(files), F.col("fields")
    ).limit(0)
    return reduce(DataFrame.union, written_tables.values(), empty_df)


def _count_matching(array_column: str, predicate: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(array_column, predicate)).cast("bigint")
