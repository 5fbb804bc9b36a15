"""Helpers for creating test data folders and reading job output."""

from __future__ import annotations

import csv
import json
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.sources.tables import SCHEMAS

csv.field_size_limit(2**30)


class DataFolder:
    """A folder of landed tables, readable as Python rows and through DuckDB."""

    def __init__(self, path: Path):
        self.path = str(path)
        self.rows = cache(
            lambda table: pq.read_table(path / f"{table}.parquet").to_pylist()
        )

    def sql(self, statement: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for table_path in Path(self.path).glob("*.parquet"):
                files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
                )
            result = connection.execute(statement)
            return [column[0] for column in result.description], result.fetchall()


def append_rows(
    data_dir: Path, table: str, rows: list[dict], columns: list[str] | None = None
) -> None:
    """Append rows to a landed table as a new Parquet part file; missing columns are null."""
    if table in SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    else:
        names = columns or list(rows[0])
        schema = pa.schema(
            {name: pa.int64() if name == "row_seq" else pa.string() for name in names}
        )
    table_path = data_dir / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    # Write to a hidden file, which Spark skips, so a running stream never reads a partial file.
    temp_path = table_path / ".landing"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(part_path)


def page(
    page_id: int, endpoint: str, body: object, tenant: str = "acme", **overrides: object
) -> dict:
    """Build an ``api_pages`` row for a successful API response."""
    metadata = {
        "page_id": page_id,
        "tenant": tenant,
        "endpoint": endpoint,
        "http_status": 200,
    }
    return {**metadata, "body": json.dumps(body), **overrides}


def read_csv_files(table_path: Path, delimiter: str = ";") -> list[list[list[str]]]:
    """Read the records of each file in a CSV output table, including headers."""
    files = []
    for path in sorted(table_path.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            files.append(list(csv.reader(csv_file, delimiter=delimiter)))
    return files


def read_csv_table(
    table_path: Path, delimiter: str = ";"
) -> tuple[list[str], list[dict]]:
    """Read the header and rows of a CSV output table; all files must have the same header."""
    files = read_csv_files(table_path, delimiter)
    (header,) = {tuple(records[0]) for records in files}
    rows = [
        dict(zip(header, record, strict=True))
        for records in files
        for record in records[1:]
    ]
    return list(header), rows


def read_parquet_rows(table_path: Path) -> list[dict]:
    return pq.read_table(table_path).to_pylist()


def report(output_dir: Path, table: str) -> dict:
    return json.loads((output_dir / f"{table}.report.json").read_text())
