"""Tests for listing type inference and cleaning, compared with plain-Python reference results."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

from sluicebox.plans.listings import corrections, inference, profiles, publish, repairs
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.data import append_rows, read_parquet_rows
from tests.support.plain import (
    MISSING_VALUES,
    YEAR_FIRST_PATTERN,
    TIMEZONE_PATTERN,
    group_by,
    sort_by_column,
    match,
    pattern,
    try_make_datetime,
    trim,
    type_of,
)


def data_column_names(rows):
    return [
        name for name in (rows[0] if rows else ()) if name not in ("row_seq", "tenant")
    ]


def iter_tenant_columns(data):
    """Return (tenant, column name, rows) for each tenant and column, with rows in arrival order."""
    rows_by_tenant = group_by(
        sort_by_column(data.rows("listings")), lambda row: row["tenant"]
    )
    return [
        (tenant, name, rows)
        for tenant, rows in rows_by_tenant.items()
        for name in data_column_names(rows)
    ]


def infer_column_types(data):
    for tenant, name, rows in iter_tenant_columns(data):
        values = [row[name] for row in rows if row[name] not in MISSING_VALUES]
        suggested_type, count = (
            Counter(map(type_of, values)).most_common(1)[0] if values else ("STRING", 0)
        )
        mismatches = [
            trim(value) for value in values if type_of(value) != suggested_type
        ]
        confidence = 100 * count / max(len(values), 1)
        final_type = "STRING" if mismatches else suggested_type
        counts = len(rows), len(values)
        yield tenant, name, *counts, suggested_type, len(
            mismatches
        ), confidence, final_type, mismatches[:20]


def is_date_in_range(year, month, day, *time_parts):
    return (
        1900 <= year <= 2100
        and 1 <= month <= 12
        and try_make_datetime(year, 1, day, *time_parts)
    )


def repaired_date(cell):
    value = trim(cell) or None
    if date_match := match(r"(\d\d?)/(\d\d)/(\d{4})", value):
        day, month, year = map(int, date_match.groups())
        return (
            f"{year}-{month:02}-{day:02}"
            if is_date_in_range(year, month, day)
            else None
        )
    return value


def repaired_timestamp(cell):
    value = trim(cell) or None
    if timestamp_match := match(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d):(\d\d)", value
    ):
        first, second, year, *time_parts = map(int, timestamp_match.groups())
        for month, day in ((second, first), (first, second)):
            if is_date_in_range(year, month, day, *time_parts):
                return "{}-{:02}-{:02} {:02}:{:02}:{:02}".format(
                    year, month, day, *time_parts
                )
    timestamp_match = match(
        rf"(\d{{4}}-\d\d-\d\d \d\d?:\d\d:\d\d) {TIMEZONE_PATTERN}", value
    )
    return timestamp_match[1] if timestamp_match else value


def normalize_missing_value(cell):
    if match(r"-?\d+\.\d{7,}", trim(cell)):
        rounded = Decimal(trim(cell)).quantize(
            Decimal("0.000001"), ROUND_HALF_UP, Context(prec=200)
        )
        return f"{rounded:f}".rstrip("0").rstrip(".") if rounded else "0"
    return None if cell in (*MISSING_VALUES, "Null") else cell


def test_value_pattern_counts(spark, data):
    rows = data.rows("listings")
    counts = Counter(
        (name, pattern(row[name])) for name in data_column_names(rows) for row in rows
    )
    assert_rows_equal(
        inference.value_pattern_counts(spark, data.path),
        [(*key, n) for key, n in counts.items()],
    )


def test_column_type_inference(spark, data, tmp_path):
    expected = list(infer_column_types(data))
    assert_rows_equal(
        inference.column_type_inference(spark, data.path, str(tmp_path)), expected
    )
    saved_schemas = {
        row["tenant"]: row["fields"] for row in read_parquet_rows(tmp_path / "schemas")
    }
    by_tenant = group_by(expected, lambda row: row[0])
    assert saved_schemas == {
        tenant: [{"name": row[1], "type": row[7]} for row in rows]
        for tenant, rows in by_tenant.items()
    }


def test_type_inconsistency_report(spark, data):
    expected = []
    for tenant, columns in group_by(
        infer_column_types(data), lambda row: row[0]
    ).items():
        affected_columns = [
            row for row in columns if row[5] and row[5] * 10_000 >= row[3]
        ]
        most_affected_types = Counter(
            sorted(row[4] for row in affected_columns)
        ).most_common(3)
        string_fallback_count = sum(row[5] > 0 for row in columns)
        expected.append(
            (
                tenant,
                len(columns) - string_fallback_count,
                string_fallback_count,
                sum(row[7] == "STRING" for row in columns),
                len(affected_columns),
                sum(row[5] for row in affected_columns),
                ", ".join(f"{name} ({count})" for name, count in most_affected_types),
            )
        )
    assert_rows_equal(inference.type_inconsistency_report(spark, data.path), expected)


def test_free_form_dates_are_counted_separately_from_standard_dates(spark, data):
    result = corrections.free_form_date_detection(spark, data.path).collect()
    expected = [
        (tenant, name, sum(pattern(row[name]) in ("date", "timestamp") for row in rows))
        for tenant, name, rows in iter_tenant_columns(data)
    ]
    assert_rows_equal(
        [(row.tenant, row.column_name, row.standard) for row in result], expected
    )
    assert all(
        row.incomplete <= row.free_form <= row.non_null - row.standard for row in result
    )


def test_infers_column_type_from_free_form_dates(spark, tmp_path):
    columns = {
        "spelled": ["3 Jan 2024", "2024-01-05", "5 de março de 2024"],
        "timed": ["06/01/2024 04:30", "Jan 3, 2024", None],
        "yearless": ["3/1", "05/06/2024", "7 Feb"],
        "words": ["sábado", "a combinar", "3 Jan 2024"],
    }
    rows = [
        {
            "row_seq": n,
            "tenant": "t",
            **{name: values[n] for name, values in columns.items()},
        }
        for n in range(3)
    ]
    append_rows(tmp_path, "listings", rows)
    result_df = corrections.free_form_date_detection(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select(
            "column_name", "free_form", "incomplete", "suggested_type", "final_type"
        ),
        [
            ("spelled", 2, 0, "DATE", "DATE"),
            ("timed", 2, 0, "TIMESTAMP", "TIMESTAMP"),
            ("yearless", 2, 2, "DATE", "STRING"),
            ("words", 1, 0, "STRING", "STRING"),
        ],
    )


def test_schema_type_corrections(spark, data):
    expected = []
    for tenant, name, rows in iter_tenant_columns(data):
        values = [trim(row[name]) for row in rows if trim(row[name])]
        if name in ("data_cadastro", "data_entrega"):
            matches = [value for value in values if match(r"\d\d?/\d\d?", value)]
            final_type = "STRING" if matches else "DATE"
        elif name in ("latitude", "longitude"):
            matches = [
                v
                for v in values
                if match(r"-?\d+([.,]\d+)?", v)
                and abs(Decimal(v.replace(",", "."))) <= 180
            ]
            final_type = (
                "FLOAT64" if matches and len(matches) * 5 >= len(values) * 4 else "DATE"
            )
        elif name in ("data_publicacao", "fuso"):
            matches = [
                value
                for value in values
                if match(r"[+-]\d\d(\d\d|:\d\d|:\d\d:\d\d)?", value)
            ]
            has_timestamp = any(
                match(r"\d{4}-\d\d-\d\d[ T]\d\d?:\d\d:\d\d.*", value)
                for value in values
            )
            final_type = "STRING" if matches and not has_timestamp else "TIMESTAMP"
        else:
            continue
        expected.append((tenant, name, len(values), len(matches), final_type))
    assert_rows_equal(corrections.schema_type_corrections(spark, data.path), expected)


def test_date_text_repair(spark, data):
    expected = [
        (
            row["row_seq"],
            *(repaired_date(row[name]) for name in ("data_cadastro", "data_entrega")),
            *(
                repaired_timestamp(row[name])
                for name in ("data_atualizacao", "data_publicacao", "data_visita")
            ),
        )
        for row in data.rows("listings")
    ]
    assert_rows_equal(repairs.date_text_repair(spark, data.path), expected)


def test_decimal_and_null_repair(spark, data, tmp_path):
    rows = sort_by_column(data.rows("listings"))
    repaired_rows = [
        {
            **row,
            **{
                name: normalize_missing_value(row[name])
                for name in data_column_names(rows)
            },
        }
        for row in rows
    ]
    expected = [
        (
            old["row_seq"],
            name,
            "null_word" if new[name] is None else "decimal",
            old[name],
            new[name],
        )
        for old, new in zip(rows, repaired_rows)
        for name in old
        if old[name] != new[name]
    ]
    assert_rows_equal(
        repairs.decimal_and_null_repair(spark, data.path, str(tmp_path)), expected
    )
    assert sort_by_column(read_parquet_rows(tmp_path / "listings")) == repaired_rows


def test_money_text_parse(spark, data):
    def is_suspect_amount(cell):
        return bool(
            match(
                r"\d{4,}\.\d?\d?", "".join(c for c in cell or "" if c in "0123456789.,")
            )
        )

    sale_prices = [
        (row["row_seq"], row["valor_venda"]) for row in data.rows("listings")
    ]
    expected = [
        (row_seq, plain.money(price), is_suspect_amount(price))
        for row_seq, price in sale_prices
    ]
    assert_rows_equal(repairs.money_text_parse(spark, data.path), expected)


def test_day_first_column_convert(spark, data):
    expected = []
    for tenant, name, rows in iter_tenant_columns(data):
        values_by_seq = {
            row["row_seq"]: trim(row[name]) for row in rows if row[name] is not None
        }
        date_matches = [
            match(r"(\d\d)/(\d\d)/(\d{4})(?: (\d\d):(\d\d)(?::(\d\d))?)?", value)
            for value in values_by_seq.values()
        ]
        if sum(map(bool, date_matches)) * 10 >= len(values_by_seq) * 7:
            for (row_seq, value), date_match in zip(
                values_by_seq.items(), date_matches
            ):
                parsed = date_match and try_make_datetime(
                    *date_match.group(3, 2, 1, 4, 5, 6)
                )
                expected.append(
                    (
                        row_seq,
                        name,
                        tenant,
                        (
                            str(parsed if date_match[4] else parsed.date())
                            if parsed
                            else value
                        ),
                    )
                )
    assert_rows_equal(repairs.day_first_column_convert(spark, data.path), expected)


def test_typed_gold_publish(spark, data, tmp_path):
    result_df = publish.typed_gold_publish(spark, data.path, str(tmp_path))
    rows, column_types = data.rows("listings"), {}
    for name in (
        spark.read.parquet(f"{data.path}/listings.parquet")
        .drop("row_seq", "tenant")
        .columns
    ):
        observed_types = {type_of(row[name]) for row in rows} - {"NULL"}
        column_types[name] = (
            observed_types.pop() if len(observed_types) == 1 else "STRING"
        )

    repair_by_type = {"DATE": repaired_date, "TIMESTAMP": repaired_timestamp}
    valid_rows, rejected_counts = [], Counter()
    for row in rows:
        fields = {name: normalize_missing_value(row[name]) for name in column_types}
        dates = {
            name: repair_by_type[dtype](fields[name])
            for name, dtype in column_types.items()
            if dtype in repair_by_type
        }
        date_matches = [
            match(YEAR_FIRST_PATTERN, value) for value in dates.values() if value
        ]
        if all(
            date_match and try_make_datetime(*date_match.groups())
            for date_match in date_matches
        ):
            valid_rows.append((row["tenant"], fields | dates))
        else:
            rejected_counts[row["tenant"]] += 1
    loaded_rows = [
        fields for tenant, fields in valid_rows if rejected_counts[tenant] <= 10
    ]
    totals = (
        rejected_counts.total(),
        sum(count > 10 for count in rejected_counts.values()),
        len(loaded_rows),
    )
    assert_rows_equal(
        result_df,
        [
            (name, dtype, *totals, sum(row[name] is not None for row in loaded_rows))
            for name, dtype in column_types.items()
        ],
    )
    saved_schema = json.loads((tmp_path / "listings.schema.json").read_text())
    assert saved_schema == [
        {"name": name, "type": dtype} for name, dtype in column_types.items()
    ]


def test_approx_column_cardinality(spark, data):
    result = profiles.approx_column_cardinality(spark, data.path).collect()
    assert len(result) == 26
    for name, non_null_count, estimate in result:
        values = [row[name] for row in data.rows("listings") if row[name] is not None]
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= max(
            0.05 * len(set(values)), 2 if values else 0
        )
