"""Test payload flattening against brute-force reference implementations."""

from sluicebox.plans.webhooks.payloads import (
    payload_flatten_dialects,
    payload_full_export,
    payload_shallow_flatten,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.data import read_csv_table
from tests.support.plain import parse_json, text, text_and_number


def payloads(data):
    parsed = {
        event["event_id"]: parse_json(event["payload"])
        for event in data.rows("webhook_events")
    }
    return {
        event_id: payload
        for event_id, payload in parsed.items()
        if isinstance(payload, dict)
    }


def iter_leaves(value, dialect, path=(), pending_index=()):
    """Yield flattened names and leaf values; ``pending_index`` is a list index not yet in ``path``."""
    if isinstance(value, dict):
        for key, child in value.items():
            segments = (
                (key.lower(), *pending_index)
                if dialect == "index_last"
                else (*pending_index, key)
            )
            yield from iter_leaves(child, dialect, path + segments)
    elif isinstance(value, list) and (value or dialect != "keep_empty"):
        for index, item in enumerate(value, 0 if dialect == "zero_based" else 1):
            yield from iter_leaves(item, dialect, path + pending_index, (str(index),))
    else:
        yield "_".join(path + pending_index), value


def test_payload_flatten_dialects(spark, data, tmp_path):
    expected = [
        (event_id, dialect, name, *text_and_number(leaf))
        for event_id, payload in payloads(data).items()
        for dialect in ("zero_based", "keep_empty", "index_last")
        for name, leaf in dict(iter_leaves(payload, dialect)).items()
    ]
    assert_rows_equal(
        payload_flatten_dialects(spark, data.path, str(tmp_path)), expected
    )
    header, rows = read_csv_table(tmp_path / "payloads")
    assert len(rows) == len(payloads(data))
    assert len(header) == 1 + len(
        {row[2] for row in expected if row[1] == "keep_empty"}
    )


def test_payload_shallow_flatten(spark, data):
    expected = []
    for event_id, payload in payloads(data).items():
        cells = {}
        for key, value in payload.items():
            if isinstance(value, dict):
                cells |= {f"{key}_{name}": child for name, child in value.items()}
            else:
                cells[key] = None if value == [] else value
        expected += [
            (
                event_id,
                name,
                *text_and_number("" if cell is None else cell),
                cell if isinstance(cell, dict | list) else None,
            )
            for name, cell in cells.items()
        ]
    result = collect_rows(payload_shallow_flatten(spark, data.path))
    assert_rows_equal(
        [(*row[:4], row[4] and parse_json(row[4])) for row in result], expected
    )


def test_payload_full_export(spark, data):
    rows_by_id = {
        row.event_id: row for row in payload_full_export(spark, data.path).collect()
    }
    assert rows_by_id.keys() == payloads(data).keys()
    for event_id, payload in payloads(data).items():
        row, conversions = rows_by_id[event_id], payload.get("conversions")
        assert row.conversions_0_form == text(conversions, 0, "form")
        if isinstance(conversions, list) and conversions:
            assert parse_json(row.conversions_json) == conversions
