"""Ingest extracted files into the landing tables that jobs read.

Ingestion is append-only and not idempotent: loading a folder twice counts as two fetches. Loads
into the same table must not run concurrently, because each assigns IDs after the current maximum.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox import storage
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.sources.files import read_whole_files
from sluicebox.sources.pages import read_page_files
from sluicebox.sources.tables import SCHEMAS, read_table, table_path


def land_pages(
    spark: SparkSession, data_dir: str, source_dir: str, tenant: str
) -> DataFrame:
    """Append a tenant's saved API responses to ``api_pages`` and return counts per endpoint.

    ``source_dir`` has one folder per endpoint with files like 'page_2.json', or 'sub_7_page_2.json'
    for a page fetched for parent 'sub_7'.
    """
    run_id = F.xxhash64(F.lit(uuid.uuid4().hex), "endpoint", "parent_id")
    metadata_columns = {"tenant": F.lit(tenant), "run_id": run_id}
    pages = read_page_files(spark, source_dir).withColumns(metadata_columns)
    order_by = ["endpoint", "parent_id", "page_no", "page_id"]
    return (
        _append_with_ids(pages, data_dir, "api_pages", "page_id", order_by)
        .groupBy("endpoint")
        .count()
    )


def land_files(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    """Append delimited UTF-8 files to ``landed_files`` and return counts per folder.

    ``source_dir`` has one folder per table. Each file becomes one row, so split files larger than
    about 10 MB first.
    """
    files = read_whole_files(spark, source_dir)
    order_by = ["modified_at", "file_name", "file_id"]
    return (
        _append_with_ids(files, data_dir, "landed_files", "file_id", order_by)
        .groupBy("folder")
        .count()
    )


def _append_with_ids(
    df: DataFrame, data_dir: str, table: str, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Append rows with the next sequential IDs in ``order_by`` order, then read them back."""
    spark = df.sparkSession
    path = table_path(data_dir, table)
    max_id = 0
    if storage.exists(spark, path):
        max_id = (
            read_table(spark, data_dir, table).agg(F.max(id_column)).first()[0] or 0
        )
    numbered = add_row_numbers(
        df.withColumn("_table", F.lit(table)), ["_table"], order_by, "_no"
    )
    with_ids = numbered.withColumn(id_column, F.col("_no") + max_id)
    with_ids.to(StructType.fromDDL(SCHEMAS[table])).write.mode("append").parquet(path)
    return read_table(spark, data_dir, table).filter(F.col(id_column) > max_id)
