"""Build exactly-once tables from the at-least-once webhook queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox import storage
from sluicebox.functions import arrays
from sluicebox.functions.dates import utc_date
from sluicebox.operators.columns import create_literal_df
from sluicebox.operators.documents import NUMBER, STRING, with_json
from sluicebox.plans.webhooks.events import event_day, is_late
from sluicebox.sinks.incremental import MergedTable
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import stream_table
from sluicebox.streaming import runner

_PAYLOAD_SHAPE = {
    "lead": {"name": STRING, "score": NUMBER},
    "conversions": [{"form": STRING}],
}
_HEADER_COLUMNS = ["event_id", "tenant", "event_type", "occurred_at", "received_at"]
_HEADER_SCHEMA = """
    event_id bigint, tenant string, event_type string, occurred_at timestamp,
    received_at timestamp"""
_EVENT_SCHEMA = f"""{_HEADER_SCHEMA},
    lead_name string, lead_score double, first_form string, payload_ok boolean"""
_PARTITION_COLUMN = "received_day"
_COUNT_KEY = ["tenant", "event_day", "event_type"]
_COUNT_SCHEMA = """
    tenant string, event_day date, event_type string, events bigint, late_events bigint,
    last_received timestamp"""


def stream_webhook_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Deduplicate queued events and append them to ``events`` with their main payload fields.

    Redeliveries are dropped no matter how late they arrive. Events with an unparseable payload are
    kept, with ``payload_ok`` set to false.
    """
    output = Output.open(spark, output_dir)
    sink = EventSink(output)
    stream_df = stream_table(spark, data_dir, "webhook_events")
    runner.run(stream_df, sink, output.path("events"), every)
    return sink.read().drop("received_at")


def stream_daily_lead_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Maintain daily event counts per tenant and event type in the ``daily_counts`` table.

    A late event updates the count for its event day. Events can arrive weeks late, so a day's
    counts are never finalized.
    """
    output = Output.open(spark, output_dir)
    sink = DailyCountSink(output)
    stream_df = stream_table(spark, data_dir, "webhook_events").select(*_HEADER_COLUMNS)
    runner.run(stream_df, sink, output.path("daily_counts"), every)
    return sink.read()


class EventStore:
    """Deduplicated events, partitioned by received date and tagged with their micro-batch ID.

    A redelivery has the same ``received_at`` as the original, so each batch lists and reads only
    the partitions it touches, regardless of table size. Spark's streaming deduplication would
    either keep every ID in state indefinitely or, with a watermark, drop late events.
    """

    def __init__(self, output: Output, table_name: str, schema: str):
        self._spark = output.spark
        self._path = output.path(table_name)
        self._schema = schema

    def append(
        self, events_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> list[str]:
        """Append events that are not yet stored and return the batch's partition paths.

        The write is idempotent: a replayed batch adds only the rows its earlier attempt missed.
        """
        received_day = utc_date("received_at").alias(_PARTITION_COLUMN)
        day_rows = batch_df.select(received_day).distinct().collect()
        partition_paths = [
            f"{self._path}/{_PARTITION_COLUMN}={row[_PARTITION_COLUMN]}"
            for row in day_rows
        ]
        new_df = events_df.select("*", received_day).distinct()
        if storage.exists(self._spark, self._path):
            new_df = new_df.join(self._scan(partition_paths), "event_id", "left_anti")
        rebalanced_df = new_df.withColumn(
            "_batch", F.lit(batch_id).cast("bigint")
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.parquet(self._path, "append", partitionBy=_PARTITION_COLUMN)
        return partition_paths

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self._scan([self._path]).drop(_PARTITION_COLUMN, "_batch")

    def read_batch(self, partition_paths: list[str], batch_id: int) -> DataFrame:
        """Return the events written by the given micro-batch."""
        return self._scan(partition_paths).filter(F.col("_batch") == batch_id)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self._schema}, _batch bigint, {_PARTITION_COLUMN} date"
        existing_paths = [path for path in paths if storage.exists(self._spark, path)]
        if not existing_paths:
            return create_literal_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*existing_paths)
        )


class EventSink:
    """Micro-batch sink that parses payloads and appends previously unseen events."""

    def __init__(self, output: Output):
        self._events = EventStore(output, "events", _EVENT_SCHEMA)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Extract the fields before deduplicating to avoid shuffling the raw payloads.
        fields = F.col("fields")
        events_df = with_json(batch_df, "fields", "payload", _PAYLOAD_SHAPE).select(
            *_HEADER_COLUMNS,
            fields["lead"]["name"].alias("lead_name"),
            fields["lead"]["score"].alias("lead_score"),
            arrays.first(fields["conversions"])["form"].alias("first_form"),
            fields.isNotNull().alias("payload_ok"),
        )
        self._events.append(events_df, batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self._events.read()


class DailyCountSink:
    """Micro-batch sink that adds each batch's new events to the stored daily counts."""

    def __init__(self, output: Output):
        self._counted = EventStore(output, "counted_events", _HEADER_SCHEMA)
        schema = StructType.fromDDL(_COUNT_SCHEMA)
        self._counts = MergedTable(
            output.spark,
            output.path("daily_counts"),
            schema,
            _COUNT_KEY,
            _aggregate_counts,
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Derive the counts from the stored events so a failure between the two writes loses no data.
        partition_paths = self._counted.append(
            batch_df.select(*_HEADER_COLUMNS), batch_df, batch_id
        )
        increments_df = self._counted.read_batch(partition_paths, batch_id).select(
            "tenant",
            event_day().alias("event_day"),
            F.coalesce("event_type", F.lit("unknown")).alias("event_type"),
            F.lit(1).alias("events"),
            F.when(is_late(), 1).otherwise(0).alias("late_events"),
            F.col("received_at").alias("last_received"),
        )
        self._counts.upsert(increments_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._counts.read()


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_COUNT_KEY).agg(
        F.sum("events").alias("events"),
        F.sum("late_events").alias("late_events"),
        F.max("last_received").alias("last_received"),
    )
