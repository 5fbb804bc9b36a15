"""Test streaming job results and their consistency across batching, replays and restarts."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.sinks.incremental import BatchTable
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import stream_table
from sluicebox.streaming import runner
from sluicebox.streaming.pages import PageSink, stream_page_ingest
from sluicebox.streaming.properties import PropertySink, stream_property_upsert
from sluicebox.streaming.webhooks import (
    EventStore,
    stream_daily_lead_counts,
    stream_webhook_dedupe,
)
from tests.support import plain
from tests.support.awkward import TableGenerator
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.data import append_rows
from tests.support.faults import crash_after_call


def test_stream_page_ingest(spark, data, tmp_path):
    expected = []
    for page in data.rows("api_pages"):
        records = plain.parse_page_records(page)
        failure = (
            "bad_json"
            if plain.parse_json(page["body"]) is plain.INVALID
            else "bad_shape"
        )
        outcome = (
            "http_error"
            if page["http_status"] != 200
            else failure if records is None else "loaded"
        )
        expected.append(
            (page["page_id"], page["endpoint"], outcome, len(records or []))
        )
    assert_rows_equal(stream_page_ingest(spark, data.path, str(tmp_path)), expected)

    sink = PageSink(Output(spark, str(tmp_path)))
    bad_pages = [
        page
        for page in data.rows("api_pages")
        if plain.parse_page_records(page) is None
    ]
    quarantined = sink.quarantined().select("page_id", "body")
    assert_rows_equal(
        quarantined, [(page["page_id"], page["body"]) for page in bad_pages]
    )

    listings = sink.endpoint_table("imoveis").collect()
    expected_lineage = [
        (page["tenant"], page["page_id"], key)
        for page, key, _ in plain.records(data, "imoveis")
    ]
    assert_rows_equal(
        [(row.tenant, row.page_id, row.id) for row in listings], expected_lineage
    )


def test_stream_webhook_dedupe(spark, data):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    expected = set()
    for event in data.rows("webhook_events"):
        payload = plain.parse_json(event["payload"])
        expected.add(
            (
                event["event_id"],
                event["tenant"],
                event["event_type"],
                event["occurred_at"],
                string_or_none(plain.get(payload, "lead", "name")),
                plain.number(payload, "lead", "score"),
                string_or_none(plain.get(payload, "conversions", 0, "form")),
                isinstance(payload, dict),
            )
        )
    assert_rows_equal(stream_webhook_dedupe(spark, data.path), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_page_ingest, "api_pages"),
        (stream_webhook_dedupe, "webhook_events"),
        (stream_daily_lead_counts, "webhook_events"),
        (stream_property_upsert, "deal_fragments"),
    ],
)
def test_incremental_runs_with_crash_recovery_match_single_run(
    spark, tmp_path, job, table
):
    rows = TableGenerator(2).tables()[table]
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    append_rows(tmp_path, table, rows[0::3])
    job(spark, input_dir, output_dir)

    append_rows(tmp_path, table, rows[1::3])
    store_class = EventStore if table == "webhook_events" else BatchTable
    with crash_after_call(store_class, "append", 1), pytest.raises(
        StreamingQueryException
    ):
        job(spark, input_dir, output_dir)

    append_rows(tmp_path, table, rows[2::3])
    single_run_rows = collect_rows(job(spark, input_dir))
    for _ in range(2):
        assert_rows_equal(job(spark, input_dir, output_dir), single_run_rows)


def test_batch_reads_only_its_own_date_partitions(spark, tmp_path):
    def ingest_events(*days):
        events = [
            {"event_id": n, "received_at": datetime(2025, 1, n, tzinfo=UTC)}
            for n in days
        ]
        append_rows(tmp_path, "webhook_events", events)
        return stream_webhook_dedupe(spark, str(tmp_path), str(tmp_path / "out"))

    ingest_events(1, 2, 3)
    (partition_file,) = (tmp_path / "out" / "events" / "received_day=2025-01-02").rglob(
        "*.parquet"
    )
    original_bytes = partition_file.read_bytes()
    # Corrupt this partition so that the next batches fail if they read it.
    partition_file.write_bytes(bytes(len(original_bytes)))
    ingest_events(1, 3)
    events_df = ingest_events(4)
    partition_file.write_bytes(original_bytes)
    assert_rows_equal(events_df.select("event_id"), [(1,), (2,), (3,), (4,)])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def append_amount(row_seq, amount):
        props = [{"name": "amount", "value": amount}]
        append_rows(
            tmp_path,
            "deal_fragments",
            [{"row_seq": row_seq, "object_id": 1, "props": props}],
        )

    append_amount(2, "first")
    sink = PropertySink(Output(spark, str(tmp_path / "out")))
    stream = stream_table(spark, str(tmp_path), "deal_fragments")
    query = runner.start(
        stream, sink, str(tmp_path / "out" / "properties"), every="1 second"
    )
    try:
        for row_seq, amount, expected in [(3, "newer", "newer"), (1, "stale", "newer")]:
            query.processAllAvailable()
            append_amount(row_seq, amount)
            query.processAllAvailable()
            assert_rows_equal(sink.read().select("property_value"), [(expected,)])
    finally:
        query.stop()


def test_rejects_existing_table_without_checkpoint(spark, tmp_path):
    append_rows(tmp_path, "webhook_events", [])
    BatchTable(spark, str(tmp_path / "out" / "events")).append(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="events_progress is missing"):
        stream_webhook_dedupe(spark, str(tmp_path), str(tmp_path / "out"))
