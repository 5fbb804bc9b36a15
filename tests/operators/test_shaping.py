"""Test column transformations, struct and array flattening, and wide tables."""

from datetime import date, datetime

import pytest

from sluicebox.functions.names import pascal_name
from sluicebox.operators import calendars, columns, filters, nested, wide
from tests.support.compare import (
    assert_column_function,
    assert_rows_equal,
    collect_rows,
)


def as_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def test_empty_columns_are_dropped(spark):
    df = spark.createDataFrame(
        [(1, None, " "), (None, None, None)], "a int, b int, c string"
    )
    assert columns.drop_empty_columns(df).columns == ["a"]
    assert columns.drop_empty_columns(df, blank_is_empty=False).columns == ["a", "c"]
    assert columns.drop_empty_columns(df.limit(0)).columns == ["a", "b", "c"]
    with pytest.raises(ValueError, match="every column is empty"):
        columns.drop_empty_columns(df.drop("a"))


def test_whole_number_columns_are_cast_to_integers(spark):
    rows = [(1.0, 2.0, 2.5, 1e30), (None, None, 3.0, float("nan"))]
    df = spark.createDataFrame(
        rows, "user_id double, cidade double, rate double, huge double"
    )
    narrowed_df = columns.narrow_to_integers(df, zero_filled=columns.ID_COLUMN)
    assert list(dict(narrowed_df.dtypes).values()) == [
        "bigint",
        "bigint",
        "double",
        "double",
    ]
    assert_rows_equal(narrowed_df.select("user_id", "cidade"), [(1, 2), (0, None)])


def test_conform_to_schema_matches_target_schema_exactly(spark):
    df = spark.createDataFrame(
        [("3.7", "x", 1), ("n/a", "5", 2)], "clicks string, size string, extra int"
    )
    schema = {"size": "int", "clicks": "bigint", "spend": "double", "link": "string"}
    conformed_df = columns.conform_to_schema(
        df, schema, zero_filled=["clicks", "spend"]
    )
    assert conformed_df.dtypes == list(schema.items())
    assert_rows_equal(conformed_df, [(None, 3, 0.0, None), (5, 0, 0.0, None)])


def test_columns_are_dropped_reordered_and_backfilled_by_name(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["valortotal", "task_1", "task_10", "id"]
    )
    result = columns.backfill_aliases(
        columns.drop_matching_columns(df, "task_[1-9]"), ["valor_total", "data_fim"]
    )
    assert collect_rows(columns.reorder_columns(result, "task_10")) == [(3, 4, 1, 1)]


def test_nested_fields_are_renamed_and_flattened(spark):
    schema = """
        IdPessoa int, Fones array<struct<TipoFone string, Ramais array<int>>>, Vazio array<int>"""
    df = spark.createDataFrame(
        [(1, [("casa", [7]), ("loja", None)], []), (2, None, None)], schema
    )
    renamed_df = nested.rename_fields(df, pascal_name)
    first_row, second_row = as_dicts(nested.flatten(renamed_df))
    assert first_row == {
        "id_pessoa": 1,
        "fones_1_tipo_fone": "casa",
        "fones_1_ramais_1": 7,
        "fones_2_tipo_fone": "loja",
    }
    assert set(second_row.values()) == {2, None}
    assert "fones_0_ramais_0" in nested.flatten(renamed_df, first_index=0).columns


def test_flatten_can_preserve_arrays(spark):
    df = spark.createDataFrame(
        [("early", ([1, 2, 3], "late"))], "a_c string, a struct<b array<int>, c string>"
    )
    assert as_dicts(nested.flatten(df, spread_lists=False)) == [
        {"a_c": "late", "a_b": [1, 2, 3]}
    ]


def test_flatten_expands_long_arrays_into_columns(spark):
    df = spark.createDataFrame([(list(range(1001)),), ([7],)], "n array<int>")
    assert_rows_equal(
        nested.flatten(df).select("n_1", "n_1001"), [(0, 1000), (7, None)]
    )


def test_pivot_map_creates_unique_columns_for_edge_case_keys(spark):
    entries = {"": "1", "A": "2", "a": "3", "a.b`c": "4", "id": None}
    df = spark.createDataFrame(
        [(1, entries), (2, None)], "id int, values map<string, string>"
    )
    pivoted_df = wide.pivot_map(df, "values", keep=["id"])
    assert len({name.lower() for name in pivoted_df.columns}) == 6
    assert_rows_equal(pivoted_df, [(1, *entries.values()), (2, *[None] * 5)])


def test_exceeding_column_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(wide, "WIDEST_TABLE", 2)
    df = spark.createDataFrame(
        [({"a": "1", "b": None, "c": "3"}, [1, 2, 3])], ["values", "n"]
    )
    for transform in (lambda: wide.pivot_map(df, "values"), lambda: nested.flatten(df)):
        with pytest.raises(ValueError, match="more than 2 columns"):
            transform()


def test_wide_table_formats_whole_number_columns_as_integers(spark):
    first_row = [
        ("n", "2.0", "number"),
        ("rate", "2.0", "number"),
        ("code", "2.0", "string"),
    ]
    second_row = [
        ("n", "1e2", "number"),
        ("rate", "2.5", "number"),
        ("void", " ", "string"),
    ]
    schema = "cells array<struct<column_name string, text string, json_type string>>"
    df = spark.createDataFrame([(first_row,), (second_row,)], schema)
    wide_df = wide.build_wide_table(df, sort_by_name=True)
    assert wide_df.columns == ["code", "n", "rate"]
    assert_rows_equal(wide_df, [("2.0", "2", "2.0"), (None, "100", "2.5")])


def test_date_range_includes_entire_end_date(spark):
    timestamps = {
        "2023-12-31T23:59:59Z": False,
        "2024-01-01T00:00Z": True,
        "2024-01-02T23:59:59.9999Z": True,
    }
    cases = {
        datetime.fromisoformat(text): in_range for text, in_range in timestamps.items()
    }
    assert_column_function(
        spark,
        lambda ts: filters.within_days(ts, date(2024, 1, 1), date(2024, 1, 2)),
        cases,
        "timestamp",
    )


def test_month_windows_are_contiguous_and_measured_from_each_window_start(spark):
    df = spark.createDataFrame([(date(2023, 11, 30),)], "first date")
    windows_df = calendars.month_windows(df, "first", date(2024, 6, 2), 3).drop("first")
    assert [
        (index, str(start), str(end)) for index, start, end in windows_df.collect()
    ] == [
        (1, "2023-11-30", "2024-02-29"),
        (2, "2024-03-01", "2024-06-01"),
        (3, "2024-06-02", "2024-06-02"),
    ]
