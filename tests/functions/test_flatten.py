"""Tests for flattening individual JSON records. The malformed JSON samples are synthetic."""

from dataclasses import replace

import pytest

from sluicebox.functions.flatten import Flattener, FlattenStyle
from sluicebox.functions.json_text import make_json_parser, literal_to_json
from tests.support.compare import assert_column_function

RECORD = """
    {"Id": 1.50, "tags": ["a"], "items": [{"N": true}], "none": [], "void": {}, "x": {"y": null}}"""
A = ("a", "string")
TRUE = ("true", "boolean")
NULL = (None, "null")
TAGS, EMPTY = ('["a"]', "list"), ("[]", "list")


def flatten(text, **options):
    fields = Flattener(FlattenStyle(**options))(make_json_parser()(text))
    return fields and {name: (value, json_type) for name, value, json_type in fields}


def number(text):
    return text, "number"


@pytest.mark.parametrize(
    ("options", "lists"),
    [
        ({}, {"tags_1": A, "items_1_N": TRUE}),
        ({"first_index": 0}, {"tags_0": A, "items_0_N": TRUE}),
        ({"index_after_key": True}, {"tags_1": A, "items_N_1": TRUE}),
        ({"keep_empty_lists": True}, {"tags_1": A, "items_1_N": TRUE, "none": NULL}),
        (
            {"lists": "json"},
            {"tags": TAGS, "items": ('[{"N":true}]', "list"), "none": EMPTY},
        ),
        ({"lists": "objects"}, {"tags": TAGS, "items_1_N": TRUE, "none": EMPTY}),
    ],
)
def test_list_styles(options, lists):
    assert flatten(RECORD, **options) == {"Id": number("1.50"), **lists, "x_y": NULL}


def test_both_mode_emits_flattened_and_json_lists():
    expected = {"a_1": number("2.50"), "a_json": ("[2.50]", "list")}
    assert flatten('{"a": [2.50]}', lists="both") == expected


def test_name_collision_keeps_last_value():
    assert flatten('{"a_b": 1, "a": {"b": 2}}') == {"a_b": number("2")}
    assert flatten('{"a_b": 1, "a": {"b": 2}, "a_b": 3}') == {"a_b": number("3")}


def test_single_line_applies_only_to_top_level_strings():
    fields = flatten(r'{"a": "x\r\ny", "b": ["x\ny"]}', single_line=True)
    assert fields == {"a": ("x y", "string"), "b_1": ("x\ny", "string")}


def test_parses_embedded_json_only_if_valid():
    fields = flatten(r'{"a": "{\"b\": 1}", "c": "{oops"}', embedded_json=True)
    assert fields == {"a_b": number("1"), "c": ("{oops", "string")}


def test_only_member_selects_nested_object_as_root():
    assert flatten(RECORD, only_member="x") == {"y": NULL}
    assert flatten(RECORD, only_member="tags") is None


def test_handles_nesting_beyond_recursion_limit():
    nested_json = '{"a":' * 1500 + "1" + "}" * 1500
    assert flatten(nested_json) == {"_".join("a" * 1500): number("1")}
    assert flatten(nested_json, max_depth=1) == {"a": (nested_json[5:-1], "object")}


@pytest.mark.parametrize(
    "text", [None, "", "[1]", '{"a": NaN}', '{"a": 1} x', "{'a': 1}", '{"a": 01}']
)
def test_returns_none_for_invalid_or_non_object_json(text):
    assert flatten(text) is None


def test_rejects_unknown_list_mode():
    with pytest.raises(ValueError, match="lists must be"):
        replace(FlattenStyle(), lists="rows")


def test_converts_python_literals_to_json_without_executing_code(spark):
    unchanged = [None, '{"a": "\\/"}', "{'a': 1", "{'a': print(1)}"]
    cases = {"{'a': None, 'b': 'None'}": '{"a": null, "b": "None"}'}
    assert_column_function(
        spark, literal_to_json, cases | dict(zip(unchanged, unchanged))
    )
