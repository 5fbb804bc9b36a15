"""Test extracting declared fields from JSON strings. Malformed JSON inputs are intentional."""

import json
import random

import pytest

from sluicebox.functions.flatten import FlattenStyle, flatten_json
from sluicebox.functions.variants import json_type
from sluicebox.operators.documents import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TEXT,
    OptionalMember,
    MapOf,
    OneOrMany,
    with_document,
    with_json,
)
from tests.support import plain
from tests.support.compare import collect_rows


def read(spark, texts, shape):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row[0]
        for row in collect_rows(with_json(df, "value", "text", shape).select("value"))
    ]


def test_readers_return_null_for_mismatched_types(spark):
    values = '[1.50, 2E3, -7, "7", ":", "{", "true", true, null, [1], {"a": 1}]'
    nulls = [None] * 3
    assert read(spark, [values], [TEXT]) == [
        ["1.50", "2E3", "-7", "7", ":", "{", "true", "true", *nulls]
    ]
    assert read(spark, [values], [STRING]) == [
        [*nulls, "7", ":", "{", "true", None, *nulls]
    ]
    assert read(spark, [values], [NUMBER]) == [[1.5, 2000.0, -7.0, *[None] * 8]]
    assert read(spark, [values], [INTEGER]) == [[None, None, -7, *[None] * 8]]
    assert read(spark, [values], [BOOLEAN]) == [[*[None] * 7, True, *nulls]]
    types = [*["number"] * 3, *["string"] * 4, "boolean", "null", "list", "object"]
    assert read(spark, [values], [json_type]) == [types]


def test_only_text_fields_preserve_number_formatting(spark):
    text = r'{"id" : 7.50, "in": [{"id": -0}], "value": 7.50, "note": "\"id\": 1.0"}'
    shape = {"id": TEXT, "in": [{"id": TEXT}], "value": NUMBER, "note": TEXT}
    expected = {"id": "7.50", "in": [{"id": "-0"}], "value": 7.5, "note": '"id": 1.0'}
    assert read(spark, [text], shape) == [expected]


@pytest.mark.parametrize(
    "shape", [{"a": TEXT, "b": {"a": NUMBER}}, {"a": [TEXT], "b": NUMBER}]
)
def test_text_and_number_fields_require_separate_keys(spark, shape):
    with pytest.raises(ValueError, match="separate keys"):
        read(spark, ["{}"], shape)


def test_optional_member_distinguishes_null_from_missing(spark):
    actual = read(
        spark, ['[{"a": 1}, {"a": null}, {}]'], [{"a": OptionalMember(NUMBER)}]
    )
    assert actual == [[{"a": {"value": 1.0}}, {"a": {"value": None}}, {"a": None}]]


def test_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    assert read(spark, ['{"id": 1, "ID": 2, "id": 3}'], {"id": TEXT}) == [{"id": "3"}]


def test_map_of_distinguishes_null_from_missing(spark):
    assert read(spark, ['{"a": null}', "{}", "[]"], MapOf(TEXT)) == [
        [("a", None)],
        [],
        None,
    ]


def test_one_or_many(spark):
    actual = read(spark, ['[{"a": 1}, [{"a": 2}, 3]]'], [OneOrMany({"a": TEXT})])
    assert actual == [[[{"a": "1"}], [{"a": "2"}, None]]]


def test_long_strings_and_arrays_are_not_truncated(spark):
    words = ['say "hi"\n' * 100_000] + ["x"] * 50_000
    assert read(spark, [json.dumps(words)], [STRING]) == [words]


def test_parsers_handle_unpaired_surrogate_consistently(spark):
    df = spark.createDataFrame([(json.dumps({"a": "x\ud800"}),)], "text string")
    result = with_json(df, "value", "text", {"a": TEXT}).select(
        "value.a", flatten_json("text", FlattenStyle())
    )
    assert tuple(result.first()) == ("x?", [[("a", "x?", "string")]])


@pytest.mark.parametrize("shape", [NUMBER, [TEXT], {"c": TEXT}])
def test_json_validation_matches_strict_parser(spark, shape):
    rng, texts = random.Random(7), []
    valid_texts = [
        '{"a": [1, -2.5e3, "x\\"y"], "b" : {"c": null}}',
        '{"c": 1.0}',
        "[true, 0]",
        '"s"',
        "12",
    ]
    for _ in range(5_000):
        chars = list(rng.choice(valid_texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                [*"{}[],:\"\\ -+.0e1\n\t\x0b'", "", ",0]"]
            )
        texts.append("".join(chars))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    df = with_document(df, "parsed", "text", shape)
    actual = df.select("text", df.parsed.isNotNull()).collect()
    expected = {text: plain.parse_json(text) is not plain.INVALID for text in texts}
    assert [text for text, is_valid in actual if is_valid != expected[text]] == []
