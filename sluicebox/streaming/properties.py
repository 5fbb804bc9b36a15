"""Maintain the latest value of each deal property from a stream of fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluicebox.operators.dedupe import keep_last
from sluicebox.plans.properties.merge import explode_properties
from sluicebox.sinks.incremental import MergedTable
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import stream_table
from sluicebox.streaming import runner

_MERGE_KEY = ["object_id", "property_name"]
_SCHEMA = """
    object_id bigint, property_name string, property_value string, row_seq bigint,
    fetched_at timestamp, position int"""


def stream_property_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Upsert the latest value of each deal property into the ``properties`` table.

    An older fragment never overwrites a newer one, even if it arrives in a later batch.
    """
    output = Output.open(spark, output_dir)
    sink = PropertySink(output)
    stream_df = stream_table(spark, data_dir, "deal_fragments")
    runner.run(stream_df, sink, output.path("properties"), every)
    return sink.read()


class PropertySink:
    """Upserts each micro-batch of fragments into the ``properties`` table."""

    def __init__(self, output: Output):
        self._schema = StructType.fromDDL(_SCHEMA)
        self._table = MergedTable(
            output.spark,
            output.path("properties"),
            self._schema,
            _MERGE_KEY,
            _get_latest_properties,
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        column_mapping = {"name": "property_name", "value": "property_value"}
        entries = explode_properties(batch_df).withColumnsRenamed(column_mapping)
        self._table.upsert(entries.select(*self._schema.names), batch_id)

    def read(self) -> DataFrame:
        """Return one row per deal and property, with its source fragment's metadata."""
        return self._table.read().drop("position")


def _get_latest_properties(entries: DataFrame) -> DataFrame:
    return keep_last(entries, _MERGE_KEY, ["row_seq", "position"])
