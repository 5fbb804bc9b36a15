"""Config-driven ingestion: load any source from its endpoint definitions without code changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.base import named
from sluicebox.functions.flatten import Flattener
from sluicebox.functions.text import is_filled
from sluicebox.operators import wide
from sluicebox.operators.columns import columns_except, create_literal_df
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.joins import salted_join
from sluicebox.session import map_concurrently
from sluicebox.sinks.incremental import JOB_ERRORS
from sluicebox.sinks.output import Output, gold_table_name, raw_table_name
from sluicebox.sources import pages
from sluicebox.sources.files import CsvFormat, read_csv_strict
from sluicebox.storage import cached

log = logging.getLogger(__name__)

CRM_TABLES = {
    "assinaturas": {"endpoint": "subscriptions", "path": "data"},
    "cobrancas": {
        "endpoint": "subscription_payments",
        "path": "data",
        "parent": "assinaturas",
    },
    "pessoas": {"endpoint": "clientes", "path": "data.itens"},
    "negocios": {"endpoint": "oportunidades"},
    "vendas": {"endpoint": "resumo", "path": "pedidoVenda", "form": "single"},
}
# Lineage columns added to each record. These replace any source fields of the same name.
LINEAGE_TYPES = {
    "page_id": "bigint",
    "pos": "int",
    "tenant": "string",
    "parent_id": "string",
    "fetched_at": "timestamp",
}

_RESULT_SCHEMA = """
    table_name string, page_id bigint, pos int, tenant string, parent_id string,
    fetched_at timestamp, record_id string, filled bigint, parent_page_id bigint, parent_pos int"""


@dataclass(frozen=True)
class TableSource:
    """A table's ``endpoint``, dotted record ``path``, record ``form`` and optional ``parent``."""

    endpoint: str
    path: str = pages.ROOT_RECORD_PATH
    form: str = "list"
    parent: str | None = None


def configured_source_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "crm",
    tables: Mapping[str, Mapping[str, str]] = CRM_TABLES,
) -> DataFrame:
    """Load the configured endpoints as gold tables of full records, joinable by tenant and parent.

    Each entry in ``tables`` has the fields of :class:`TableSource` and produces a validated CSV
    table, a raw table and a gold copy, with all source fields preserved as is. A failed table does
    not stop the others. The reports count pages without usable records and orphaned child records.
    Returns one row per record with its lineage columns and the position of its parent's first row.
    """
    sources = {table: TableSource(**config) for table, config in tables.items()}
    if unknown_parents := {source.parent for source in sources.values()} - {
        None,
        *sources,
    }:
        raise ValueError(f"these parents are not configured: {sorted(unknown_parents)}")
    out = Output.open(spark, output_dir)

    def load_table(table: str) -> DataFrame | None:
        try:
            raw_pages = pages.read_pages(spark, data_dir, sources[table].endpoint)
            return _summarize_records(
                _publish(raw_pages, sources[table], out, tool, table), table
            )
        except (*JOB_ERRORS, ValueError):
            log.exception("table %s failed", table)
            return None

    results = dict(zip(sources, map_concurrently(spark, load_table, sources)))
    loaded = {
        table: records for table, records in results.items() if records is not None
    }
    failed = [table for table in sources if table not in loaded]
    out.report(tool, success=not failed, failed_tables=failed)

    def link_to_parent(table: str) -> DataFrame:
        parents = loaded.get(sources[table].parent)
        return (
            loaded[table]
            if parents is None
            else _write_parent_links(loaded[table], parents, out, table)
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map_concurrently(spark, link_to_parent, loaded),
        create_literal_df(spark, [], _RESULT_SCHEMA),
    )


def _publish(
    raw_pages: DataFrame, source: TableSource, out: Output, tool: str, table: str
) -> DataFrame:
    envelopes = {source.endpoint: pages.Envelope((source.path,), source.form)}
    flat_records = pages.map_records(
        _make_record_flattener, cells.CELLS_TYPE, envelopes
    )
    with cached(raw_pages.withColumn("flat", flat_records).drop("body")) as flattened:
        data_cells = F.filter(
            "cells", lambda cell: ~cell["column_name"].isin(*LINEAGE_TYPES)
        )
        # Format explicitly, since Spark's CSV writer would truncate the timestamp to milliseconds.
        fetched_at = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        records = pages.explode_flat_records(flattened).withColumns(
            {"cells": data_cells, "fetched_at": fetched_at}
        )
        written = out.csv(wide.pivot_cells(records, list(LINEAGE_TYPES)), table)
        pages_without_records = flattened.filter(pages.count_records("flat") == 0)
        out.report(table, pages_without_records=pages_without_records.count())

    csv_format = CsvFormat(keeps_empty_text=True)
    validated = read_csv_strict(out.spark, out.path(table), written.columns, csv_format)
    lineage_columns = {
        name: F.col(name).cast(dtype) for name, dtype in LINEAGE_TYPES.items()
    }
    raw = out.publish(
        validated.withColumns(lineage_columns), raw_table_name(tool, table)
    )
    return out.publish(raw, gold_table_name(tool, table))


def _make_record_flattener(envelope: pages.Envelope) -> Callable[[object], list | None]:
    """Build a flattener that keeps empty objects in lists but skips an empty single record."""
    flatten = Flattener(envelope.style)
    return lambda record: (
        None if envelope.form == "single" and not record else flatten(record)
    )


def _summarize_records(gold: DataFrame, table: str) -> DataFrame:
    data_columns = columns_except(gold, *LINEAGE_TYPES)
    string_values = F.array(*map(named, data_columns)).cast("array<string>")
    record_id = F.col("id") if "id" in data_columns else F.lit(None).cast("string")
    return gold.select(
        F.lit(table).alias("table_name"),
        *LINEAGE_TYPES,
        F.when(is_filled(record_id), record_id).alias("record_id"),
        F.size(F.filter(string_values, is_filled)).cast("bigint").alias("filled"),
    )


def _write_parent_links(
    children: DataFrame, parents: DataFrame, out: Output, table: str
) -> DataFrame:
    """Join each child to its parent's first row, write ``<table>_links`` and report orphans."""
    join_keys = ["tenant", "parent_id"]
    position_columns = ["parent_page_id", "parent_pos"]
    candidates = parents.select("tenant", "record_id", "page_id", "pos").toDF(
        *join_keys, *position_columns
    )
    unique_parents = keep_first(candidates, join_keys, position_columns)
    joined = salted_join(
        children, unique_parents, join_keys, ["page_id", "pos"], "left"
    )
    links = out.table(joined, f"{table}_links")
    orphans = links.filter(F.col("parent_page_id").isNull())
    out.report(f"{table}_links", children_without_parent=orphans.count())
    return links
