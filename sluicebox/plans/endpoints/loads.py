"""Load endpoint records of any schema into flat tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.text import matches
from sluicebox.operators import wide
from sluicebox.operators.documents import TEXT
from sluicebox.session import run_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources import pages
from sluicebox.storage import cached, checkpoint

# Matches a lead's free-text history, which would add an unbounded number of columns.
LEAD_HISTORY_COLUMNS = "interacao_.*|tarefa_[1-9]_descricao"

_LISTING_SCHEMA = {"Categoria": TEXT, "Cidade": TEXT, "ValorVenda": TEXT}


def endpoint_flatten_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str = "payments",
    record_paths: Mapping[str, str] = pages.NO_RECORD_PATHS,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Write an endpoint's nested records as one wide, validated CSV table without empty columns.

    Columns are inferred from all records, so a new field needs no code change and a new endpoint
    needs only an entry in ``record_paths``. ``lineage`` lists page columns, such as 'tenant', to
    place before the record fields. Returns the table's non-empty cells.
    """
    output = Output.open(spark, output_dir)
    flat_df = pages.explode_flat_records(
        pages.read_flattened_pages(spark, data_dir, endpoint, record_paths)
    )
    records_df = checkpoint(
        flat_df.select(*dict.fromkeys(["page_id", "pos", *lineage]), "cells")
    )
    columns_df = output.table(
        wide.profile_non_empty_columns(records_df), f"{endpoint}_columns"
    )
    output.validated_csv(
        wide.build_wide_table(records_df, lineage, columns_df), endpoint
    )

    cell = F.col("cell")
    return (
        wide.explode_cells(records_df, "page_id", "pos")
        .filter(cell["text"] != "")
        .join(columns_df, "column_name", "left_semi")
        .select(
            "page_id",
            "pos",
            "column_name",
            cells.as_string_or_boolean_text(cell).alias("text_value"),
            cells.as_number(cell).alias("number_value"),
        )
    )


def chunked_batch_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str = "leads",
    unwanted: str = LEAD_HISTORY_COLUMNS,
    chunk_size: int = 500,
    record_paths: Mapping[str, str] = pages.NO_RECORD_PATHS,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Load a large endpoint as chunk files, then merge them into one table with sorted columns.

    Columns matching ``unwanted`` are dropped. Bad pages are recorded in ``bad_pages`` and skipped,
    and each run overwrites all chunks. See ``endpoint_flatten_load`` for ``record_paths`` and
    ``lineage``. Returns one row per column of the merged table.
    """
    output = Output.open(spark, output_dir)
    flattened_df = pages.read_flattened_pages(spark, data_dir, endpoint, record_paths)
    with cached(pages.with_outcome(flattened_df)) as pages_df:
        included_cells = F.filter(
            "cells", lambda cell: ~matches(cell["column_name"], unwanted)
        )
        records_df = pages.explode_flat_records(pages_df).withColumn(
            "cells", included_cells
        )
        profile_df = wide.profile_non_empty_columns(
            records_df, whole=cells.is_whole_number(F.col("cell"))
        )
        columns_df = output.table(profile_df, f"{endpoint}_columns")
        wide_df = wide.build_wide_table(
            records_df, lineage, columns_df, sort_by_name=True
        )
        bad_pages_df = pages_df.filter(F.col("outcome") != pages.LOADED).drop("flat")
        chunks_df, row_count, _ = run_concurrently(
            spark,
            lambda: output.csv(
                wide_df, f"{endpoint}_chunks", records_per_file=chunk_size
            ),
            records_df.count,
            lambda: output.table(bad_pages_df, "bad_pages"),
        )
    output.csv(chunks_df, endpoint)
    return columns_df.select(
        "column_name",
        wide.column_number().alias("column_no"),
        F.lit(row_count).cast("bigint").alias("table_rows"),
        "filled",
        (F.col("whole") == row_count).alias("is_integer"),
    )


def keyed_envelope_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load listings from an object keyed by listing code that also holds pagination metadata.

    The key is used as the listing code, regardless of the record's own id. Writes all fields to
    the table ``imoveis`` and returns the main ones.
    """
    listings_df = pages.read_page_records(
        spark, data_dir, "imoveis", _LISTING_SCHEMA, pages.SNAKE_CASE_STYLE
    ).select(
        "page_id",
        cells.cells_to_map()["id"].alias("listing_code"),
        "tenant",
        F.col("record.Categoria").alias("categoria"),
        F.col("record.Cidade").alias("cidade"),
        F.col("record.ValorVenda").alias("valor_venda"),
        "cells",
    )
    return Output.open(spark, output_dir).whole_records(listings_df, "imoveis")
