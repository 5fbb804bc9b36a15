"""Write tables, schemas and reports to a job's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox import storage
from sluicebox.functions import cells
from sluicebox.functions.names import table_identifier
from sluicebox.operators import wide
from sluicebox.operators.columns import columns_except
from sluicebox.session import map_concurrently
from sluicebox.sources.files import (
    QUOTE_ALL,
    SEMICOLON,
    CsvFormat,
    read_csv,
    validate_csv,
)

log = logging.getLogger(__name__)

# Load status values used in run summaries.
SUCCEEDED, FAILED = "Sucesso", "Falha"


@dataclass(frozen=True)
class Output:
    """A directory with one subdirectory per table. Each write overwrites only its target table."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None) -> Output:
        """Open ``output_dir``, defaulting to a new directory on shared storage."""
        root = (
            output_dir.rstrip("/")
            if output_dir
            else storage.make_unique_path(spark, "run")
        )
        log.info("writing to %s", root)
        return cls(spark, root)

    def path(self, table: str) -> str:
        """Return a table's path, sanitizing its name so it is always directly under the root."""
        return f"{self.root}/{table_identifier(table)}"

    def table(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def whole_records(
        self, df: DataFrame, table: str, fields_column: str = "cells"
    ) -> DataFrame:
        """Overwrite a Parquet table with the job's columns plus one column per source field.

        ``fields_column`` holds cells or a map of strings. Fields whose names collide with a job
        column are prefixed with 'source_'. Returns the job's columns, read from the written table.
        """
        job_columns = columns_except(df, fields_column)
        if not dict(df.dtypes)[fields_column].startswith("map"):
            df = df.withColumn(fields_column, cells.cells_to_map(fields_column))
        with storage.cached(df):
            pivoted = wide.pivot_map(
                df,
                fields_column,
                job_columns,
                lambda x: f"source_{x}" if x in job_columns else x,
            )
            return self.table(pivoted, table).select(job_columns)

    def csv(
        self,
        df: DataFrame,
        table: str,
        csv: CsvFormat = SEMICOLON,
        records_per_file: int = 0,
    ) -> DataFrame:
        """Overwrite a CSV table and return a DataFrame that reads it. Every file has a header."""
        options = _csv_options(df, csv) | {"maxRecordsPerFile": str(records_per_file)}
        df.write.mode("overwrite").options(**options).csv(self.path(table))
        return read_csv(self.spark, self.path(table), csv, df.schema)

    def validated_csv(self, df: DataFrame, table: str) -> int:
        """Overwrite a ';'-delimited CSV table, validate field counts, and return the row count."""
        self.csv(df, table)
        return validate_csv(self.spark, self.path(table), df.columns)

    def csv_per_table(
        self, records: DataFrame, keep: Sequence[str], tables: Sequence[str] = ()
    ) -> None:
        """Write flattened records as one ';'-delimited CSV table per ``table_name``.

        If ``tables`` is given, exactly those tables are written. The columns of all tables are
        discovered in a single pass. ``records`` is then scanned once per table, so it should be
        persisted, ideally sorted by table.
        """
        columns = storage.checkpoint(
            wide.profile_non_empty_columns(records, by=["table_name"])
        )

        def write_table(table: str) -> None:
            in_table = F.col("table_name") == table
            self.csv(
                wide.build_wide_table(
                    records.filter(in_table), keep, columns.filter(in_table)
                ),
                table,
            )

        map_concurrently(
            self.spark,
            write_table,
            tables or wide.count_rows_by_table(columns, "table_name"),
        )

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Create or replace a Parquet table in the current database, and save its DDL beside it."""
        return self._save_as_table(df, table, "parquet", {})

    def publish_csv(
        self, df: DataFrame, table: str, csv: CsvFormat = QUOTE_ALL
    ) -> DataFrame:
        """Create or replace a catalog table over CSV files that may contain quoted line breaks."""
        return self._save_as_table(
            df, table, "csv", csv.read_options() | _csv_options(df, csv)
        )

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return storage.list_committed_dirs(self.spark, self.root)

    def schema(self, table: str, types: Mapping[str, str]) -> None:
        """Save a table's schema as an ordered JSON list of names and warehouse types."""
        fields = [
            {"name": name, "type": type_name} for name, type_name in types.items()
        ]
        self._write_json(table, "schema", fields)

    def report(self, table: str, **metrics: object) -> None:
        """Log a table's metrics and save them as a JSON report beside it.

        Jobs that continue after a failure record it by passing ``success=False``.
        """
        level = logging.INFO if metrics.get("success", True) else logging.ERROR
        log.log(level, "%s: %s", table, metrics)
        self._write_json(table, "report", metrics)

    def failures(self) -> list[dict]:
        """Return the saved reports that record a failure."""
        reports = map(
            json.loads,
            storage.read_text_files(self.spark, f"{self.root}/*.report.json"),
        )
        return [report for report in reports if not report.get("success", True)]

    def _write_json(self, table: str, kind: str, content: object) -> None:
        text = json.dumps(content, indent=1, default=str)
        storage.write_text(self.spark, f"{self.path(table)}.{kind}.json", text)

    def _save_as_table(
        self, df: DataFrame, table: str, file_format: str, options: Mapping[str, str]
    ) -> DataFrame:
        name = f"`{table_identifier(table)}`"
        df.write.saveAsTable(
            name, file_format, "overwrite", path=self.path(table), **options
        )
        # Save the DDL so that other catalogs can register the same files.
        (ddl,) = self.spark.sql(f"SHOW CREATE TABLE {name}").first()
        storage.write_text(self.spark, f"{self.path(table)}.sql", ddl)
        return self.spark.table(name)


def raw_table_name(source_system: str, table: str) -> str:
    """Return the catalog name of a raw table ingested from a source system."""
    return f"{source_system}_{table}_raw"


def gold_table_name(source_system: str, table: str) -> str:
    """Return the catalog name of the gold table used for reporting."""
    return f"{source_system}_{table}_gold"


def _csv_options(df: DataFrame, csv: CsvFormat) -> dict[str, str]:
    # With a single column, an unquoted empty value yields a blank line, which readers skip.
    needs_quoting = len(df.columns) == 1 and csv.quoting == "minimal"
    return csv.write_options() | ({"quoteAll": "true"} if needs_quoting else {})
