"""Streaming ingestion and normalization of API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.functions import cells
from sluicebox.operators import wide
from sluicebox.sinks.incremental import BatchTable
from sluicebox.sinks.output import Output
from sluicebox.sources import pages
from sluicebox.sources.tables import repartition_if_small, stream_table
from sluicebox.streaming import runner

# Destination partitions in addition to the per-endpoint ones.
QUARANTINE_PARTITION = "quarantine"
EMPTY_PAGES_PARTITION = "empty_pages"

_SCHEMA = """
    tenant string, page_id bigint, endpoint string, outcome string, pos int,
    fields map<string, string>, http_status int, body string, destination string"""


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Flatten newly landed pages into per-endpoint records, and quarantine invalid pages.

    Returns each page's outcome and stored record count.
    """
    output = Output.open(spark, output_dir)
    sink = PageSink(output)
    stream_df = stream_table(spark, data_dir, "api_pages")
    runner.run(stream_df, sink, output.path("ingested"), every)
    return sink.read()


class PageSink:
    """Appends each micro-batch to a single table partitioned by ``destination``.

    Records go to their endpoint's partition, invalid pages (with their body) to
    QUARANTINE_PARTITION, and valid pages without records to EMPTY_PAGES_PARTITION. A single write
    parses each page once and commits all destinations together. Flattened fields are stored as a
    map, so new fields do not require schema evolution while the stream is running.
    """

    def __init__(self, output: Output):
        self._schema = StructType.fromDDL(_SCHEMA)
        self._table = BatchTable(output.spark, output.path("ingested"))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = pages.with_outcome(
            pages.flatten_pages(repartition_if_small(batch_df, "page_id"))
        )
        elements = F.when(pages.count_records("flat") > 0, F.col("flat"))
        is_record = F.col("cells").isNotNull()
        destination = (
            F.when(is_record, F.col("endpoint"))
            .when(F.col("outcome") == pages.LOADED, EMPTY_PAGES_PARTITION)
            .otherwise(QUARANTINE_PARTITION)
        )
        output_df = (
            pages_df.select("*", F.posexplode_outer(elements).alias("index", "cells"))
            .filter(is_record | F.col("index").isNull())
            .withColumn("pos", F.col("index") + 1)
            .withColumns({"fields": cells.cells_to_map(), "destination": destination})
        )
        self._table.append(
            output_df.select(*self._schema.names),
            batch_id,
            partition_by=["destination"],
        )

    def read(self) -> DataFrame:
        """Return one row per page, with its outcome and stored record count."""
        ingested_df = self._table.read(self._schema)
        return ingested_df.groupBy("page_id", "endpoint", "outcome").agg(
            F.count("pos").alias("records")
        )

    def endpoint_table(self, endpoint: str) -> DataFrame:
        """Return an endpoint's stored records, pivoted to one column per distinct field."""
        return wide.pivot_map(
            self._rows(endpoint), "fields", keep=["tenant", "page_id", "pos"]
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined pages, with their outcome and body."""
        return self._rows(QUARANTINE_PARTITION).drop("pos", "fields", "destination")

    def _rows(self, destination: str) -> DataFrame:
        return self._table.read(self._schema).filter(
            F.col("destination") == destination
        )
