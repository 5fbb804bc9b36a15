"""Test free-form date parsing."""

import random
from datetime import date, timedelta

from sluicebox.operators.free_dates import with_free_date

DATE_CASES = {
    "3 Jan 2024": (2024, 1, 3, False),
    "Monday, January 6th 2025, 7:47:23 am -03:00": (2025, 1, 6, True),
    "terça-feira, 5 de março de 2024 às 14h30": (2024, 3, 5, True),
    "1º de MAIO": (None, 5, 1, False),
    "Sept. 30, 99": (1999, 9, 30, False),
    "29-feb-24": (2024, 2, 29, False),
    "06/01/2024 04:30": (2024, 1, 6, True),
    "12/25/24": (2024, 12, 25, False),
    "6.1.25": (2025, 1, 6, False),
    "2024/1/5 5 PM": (2024, 1, 5, True),
    "2024-1-5T10:00Z": (2024, 1, 5, True),
    "29/2": (None, 2, 29, False),
    "dezembro de 2024": (2024, 12, None, False),
    "03/2024": (2024, 3, None, False),
}
NON_DATE_TEXTS = [
    None,
    "",
    "sábado",
    "may",
    "a combinar",
    "14:30",
    "1.200,00",
    "12.5",
    "30 Feb 2024",
    "1/1/1850",
    "13/13",
    "3 Jan 2024 or later",
    "1/2-2024",
    "3 quartos",
    "06/01/2024 25:00",
    "0/0/2024",
    "1.2.3",
]


def detect_dates(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(with_free_date(df, "text", "found").collect())


def test_parses_supported_date_formats(spark):
    parsed = detect_dates(spark, DATE_CASES)
    date_parts = {
        text: d and (d.year, d.month, d.day, d.has_time) for text, d in parsed.items()
    }
    assert date_parts == DATE_CASES


def test_returns_null_for_non_date_text(spark):
    assert detect_dates(spark, NON_DATE_TEXTS) == dict.fromkeys(NON_DATE_TEXTS)


def test_dates_round_trip_across_formats(spark):
    formats = [
        "%d %B %Y",
        "%A, %b %d, %Y",
        "%d.%m.%Y %H:%M",
        "%Y/%m/%d",
        "%a %d-%b-%Y %I:%M %p",
        "%Y %B %d",
    ]
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in random.Random(4).sample(range(73_000), 300)
    ]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    assert {
        text: parsed and parsed.date
        for text, parsed in detect_dates(spark, expected).items()
    } == expected
