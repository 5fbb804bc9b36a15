"""End-to-end source pipeline: landed pages to flat files to typed raw tables to gold tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null, string_schema
from sluicebox.functions.names import table_identifier
from sluicebox.operators import repair, wide
from sluicebox.operators.columns import create_literal_df
from sluicebox.operators.inference import infer_schema
from sluicebox.session import map_concurrently
from sluicebox.sinks.incremental import JOB_ERRORS
from sluicebox.sinks.output import (
    FAILED,
    SUCCEEDED,
    Output,
    gold_table_name,
    raw_table_name,
)
from sluicebox.sources import pages
from sluicebox.sources.files import read_csv_strict, read_csv
from sluicebox.storage import cached

log = logging.getLogger(__name__)

BILLING_ENDPOINTS = (
    "payments",
    "subscriptions",
    "subscription_payments",
    "transactions",
    "clientes",
)

_SUMMARY_SCHEMA = """
    endpoint string, pages bigint, bad_pages bigint, records bigint, status string,
    gold_table string, gold_rows bigint, gold_columns int, rejected bigint"""


@dataclass
class EndpointRun:
    """Status and metrics for one endpoint; the fields match the run summary schema."""

    endpoint: str
    pages: int = 0
    bad_pages: int = 0
    records: int = 0
    status: str = SUCCEEDED
    gold_table: str | None = None
    gold_rows: int = 0
    gold_columns: int = 0
    rejected: int = 0


def source_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tool: str = "crm",
    endpoints: Sequence[str] = BILLING_ENDPOINTS,
    record_paths: Mapping[str, str] = pages.NO_RECORD_PATHS,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Flatten, repair, cast and publish each of a tool's endpoints, and return a run summary.

    Each endpoint produces a validated CSV table, a schema file, a typed raw table and a gold copy.
    If more than ten of its records do not match the inferred schema, none are loaded. Endpoints run
    concurrently, and a failure in one does not stop the others; the run report records whether all
    succeeded.

    ``record_paths`` maps a new endpoint to its record array, e.g. {"invoices": "result.items"}.
    ``lineage`` lists page columns to keep as strings, such as 'tenant' and 'parent_id', for use as
    join keys between the gold tables.
    """
    output = Output.open(spark, output_dir)

    def run_endpoint(endpoint: str) -> EndpointRun:
        run = EndpointRun(endpoint)
        try:
            flattened_df = pages.read_flattened_pages(
                spark, data_dir, endpoint, record_paths
            )
            columns = _write_flat_file(flattened_df, lineage, output, run)
            if run.records and table_identifier(endpoint) in output.tables():
                _publish_flat_file(columns, lineage, output, tool, run)
        except (*JOB_ERRORS, ValueError):
            log.exception("endpoint %s failed", endpoint)
            run.status = FAILED
        return run

    runs = map_concurrently(spark, run_endpoint, endpoints)
    failed_endpoints = [run.endpoint for run in runs if run.status == FAILED]
    output.report(tool, success=not failed_endpoints, failed_endpoints=failed_endpoints)
    return create_literal_df(spark, [astuple(run) for run in runs], _SUMMARY_SCHEMA)


def _write_flat_file(
    flattened_df: DataFrame, lineage: Sequence[str], output: Output, run: EndpointRun
) -> list[str]:
    """Count the endpoint's pages, write its records if it has any, and return their columns.

    Page counts are observed during the write. A separate aggregation is needed only if the write
    is skipped or fails.
    """
    is_bad = F.col("flat").isNull()
    record_count = pages.count_records("flat")
    pages_df = flattened_df.select(
        *lineage, "flat", is_bad.alias("is_bad"), record_count.alias("records")
    )
    count_exprs = [F.count("*"), F.count_if("is_bad"), fill_null(F.sum("records"), 0)]
    observation, columns = Observation(), []
    with cached(pages_df):
        try:
            profile_df = wide.profile_non_empty_columns(
                pages.explode_flat_records(pages_df)
            )
            observed_df = pages.explode_flat_records(
                pages_df.observe(observation, *count_exprs)
            )
            wide_df = wide.build_wide_table(observed_df, lineage, profile_df)
            data_columns = set(wide_df.columns) - {*lineage, wide.EMPTY_RECORD}
            if data_columns or not pages_df.filter(F.col("records") > 0).isEmpty():
                columns = output.csv(wide_df, run.endpoint).columns
        finally:
            totals = (
                observation.get.values()
                if columns
                else pages_df.agg(*count_exprs).first()
            )
            run.pages, run.bad_pages, run.records = totals
    if run.pages and run.bad_pages == run.pages:
        run.status = FAILED
    return columns


def _publish_flat_file(
    columns: list[str],
    lineage: Sequence[str],
    output: Output,
    tool: str,
    run: EndpointRun,
) -> None:
    """Publish the file in two passes: validate and infer types, then cast and count bad rows."""
    path = output.path(run.endpoint)
    observation = Observation()
    column_types = infer_schema(
        read_csv_strict(output.spark, path, columns), columns[len(lineage) :]
    )
    output.schema(run.endpoint, dict.fromkeys(lineage, "STRING") | column_types)

    flat_df = read_csv(output.spark, path, schema=string_schema(columns))
    raw_df = output.publish(
        repair.repair_and_cast(flat_df, column_types, observation),
        raw_table_name(tool, run.endpoint),
    )
    run.rejected = observation.get["bad_rows"]
    if run.rejected > repair.MAX_BAD_RECORDS:
        log.warning(
            "%s is not loaded: %d records do not fit", run.endpoint, run.rejected
        )
        raw_df = output.publish(
            repair.repair_and_cast(flat_df.limit(0), column_types),
            raw_table_name(tool, run.endpoint),
        )
    gold_df = output.publish(raw_df, gold_table_name(tool, run.endpoint))
    run.gold_table = gold_table_name(tool, run.endpoint)
    run.gold_rows, run.gold_columns = gold_df.count(), len(gold_df.columns)
