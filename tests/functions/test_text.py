"""Tests for text cleaning functions. All tax IDs and phone numbers are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from sluicebox.functions import text
from tests.support.compare import assert_column_function
from tests.support.plain import WHITESPACE

CASES = [
    (
        text.trim,
        {
            None: None,
            "": "",
            " \t": "",
            "\xa0a b\n": "a b",
            "\x1fa": "\x1fa",
            " 🙂": "🙂",
        },
    ),
    (
        lambda _: text.trim_cell("value"),
        {
            None: None,
            "": "",
            "a": "a",
            "~a": "~a",
            "é\xa0": "é",
            " a": "a",
            "a b\n": "a b",
        },
    ),
    (
        partial(text.is_one_of, words=["não", ""]),
        {"não": True, "": True, "nãos": False, None: None},
    ),
    (
        text.is_filled,
        {None: False, "": False, "\x85 ": False, "\x00": True, " a": True},
    ),
    (
        text.words_to_null,
        {"null": None, "NULL": None, "Null": None, "NA": None, " null": " null"},
    ),
    (text.single_line, {" a \r\n  b\tc\xa0": "a b\tc"}),
    (text.collapse_white_space, {" a\tb \xa0c d\n": "a b c d", "a\x01b": "a\x01b"}),
    (text.collapse_controls, {"\x00a\x01 \x7fb\n": "a b", None: None}),
    (text.export_text, {None: "", "• a\n• b ": " a  b"}),
    (text.delimiter_safe, {None: "", ' a;"b"\r\nc\\ ': "a,'b'  c\\"}),
    (
        text.warehouse_text,
        {
            None: "0",
            " ": "0",
            "['a', 'b']": "a, b",
            "3.0.0": "3.0",
            "Fernanda": "0",
            "NaN": "NaN",
        },
    ),
    (text.unbracket, {"[[a]]": "[a]", "[a": "a", " [a] ": " [a] ", "[": ""}),
    (text.bracketed_labels, {"[a, ,b]": ["a", "b"], " [] ": None, "nan": None, "": []}),
    (partial(text.prefixed_ids, prefix="act_"), {"1, act_2,": ["act_1", "act_2"]}),
    (partial(text.last_segment, separator="/"), {"a/b/7": "7", "7": "7", "a/": ""}),
    (
        partial(text.contains_any, words=["Exists", "a.b"]),
        {"it EXISTS": True, "axb": False},
    ),
    (text.digits_only, {"+55 (11) 5550-0001": "551155500001", "٣": ""}),
    (text.tax_id, {" 000.111.222-33 ": "00011122233", "12a": "", "1 2": "", None: ""}),
    (text.flag_to_int, {"True": 1, "true": 1, "1": 1, "TRUE": 0, "None": 0, None: 0}),
    (
        partial(text.matches, pattern="a|b"),
        {"a": True, "a\n": False, "ab": False, None: None},
    ),
]


@pytest.mark.parametrize(("rule", "cases"), CASES)
def test_text_functions(spark, rule, cases):
    assert_column_function(spark, rule, cases)


def test_whitespace_definition_matches_between_python_and_spark(spark):
    chars_df = spark.createDataFrame(
        [(chr(code_point),) for code_point in range(0x3100)], "c string"
    )
    spark_whitespace = {
        row.c for row in chars_df.filter(text.trim(F.col("c")) == "").collect()
    }
    assert spark_whitespace == set(text.WHITE_SPACE) == set(WHITESPACE)


def test_cleans_long_strings_without_truncation(spark):
    long_text = "word \n" * 200_000
    assert_column_function(
        spark,
        text.export_text,
        {long_text + " " * 500_000: " ".join(long_text.split())},
    )
    assert_column_function(
        spark, text.trim, {" " * 500_000 + long_text: long_text.strip()}
    )
