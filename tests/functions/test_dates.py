"""Tests for date parsing and repair. The session time zone is deliberately not UTC."""

from datetime import date, datetime
from functools import partial

import pytest

from sluicebox.functions import dates
from tests.support.compare import assert_column_function

instant = datetime.fromisoformat

CASES = [
    (
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-1": None},
    ),
    (
        dates.iso_timestamp,
        {
            "2024-03-10 2:30": instant("2024-03-10T02:30Z"),
            "2024-01-02T03:04:05.5-0300": instant("2024-01-02T06:04:05.5Z"),
            "2024-01-02 03:04 GMT": instant("2024-01-02T03:04Z"),
            "2024-01-02 24:00:00": None,
            "2024-01-02": None,
        },
    ),
    (
        dates.zoned_timestamp,
        {
            "2024-01-02T03:04:05.25Z": instant("2024-01-02T03:04:05.25Z"),
            "2024-01-02T03:04:05-00:30": instant("2024-01-02T03:34:05Z"),
            "2024-01-02T03:04:05": None,
        },
    ),
    (
        lambda column: dates.utc_date(dates.iso_timestamp(column)),
        {
            "2024-01-02 00:30": date(2024, 1, 2),
            "1969-12-31 23:59:59.5": date(1969, 12, 31),
        },
    ),
    (
        dates.written_day,
        {"2024-06-30T23:59:59-03:00": date(2024, 6, 30), "2024-06-30 10:00:00": None},
    ),
    (
        dates.cut_timestamp_to_date,
        {
            "2025-03-01T08:42:50.000Z": "2025-03-01",
            "2025-02-30T08:42:50": "2025-02-30T08:42:50",
        },
    ),
    (
        dates.repair_date,
        {
            "5/06/2024": "2024-06-05",
            "31/02/2024": "2024-02-31",
            "12/25/2024": None,
            "3/1": "3/1",
            "": None,
        },
    ),
    (
        dates.repair_timestamp,
        {
            "25/12/2023 14:30:45": "2023-12-25 14:30:45",
            "12/25/2023 4:30:45": "2023-12-25 04:30:45",
            "5/6/2024 07:08:09": "2024-06-05 07:08:09",
            "13/13/2024 10:00:00": "13/13/2024 10:00:00",
            "2023-07-13 14:09:47 -0300": "2023-07-13 14:09:47",
            "-03:00": "-03:00",
            "": None,
        },
    ),
    (
        dates.day_first_to_iso,
        {
            "01/02/2024": "2024-02-01",
            "01/02/2024 10:30": "2024-02-01 10:30:00",
            "30/02/2024": "30/02/2024",
        },
    ),
    (
        dates.epoch_to_text,
        {
            "1710037800": "2024-03-10 02:30:00",
            "1710037800999": "2024-03-10 02:30:00",
            "17100378009": "17100378009",
            "0": None,
            "": None,
            "soon": "soon",
        },
    ),
    (partial(dates.epoch_to_text, layout="iso"), {"86401": "1970-01-02T00:00:01"}),
    (partial(dates.epoch_to_text, layout="day_first"), {"86401": "02/01/1970"}),
    (
        lambda column: dates.format_unpadded_date(
            dates.parse_long_english_date(column)
        ),
        {
            "Monday, January 6th 2025": "2025-1-6",
            "FRIDAY, may 30 2024": "2024-5-30",
            "May 3rd 2024": None,
        },
    ),
]


@pytest.mark.parametrize(("rule", "cases"), CASES)
def test_date_functions(spark, rule, cases):
    assert_column_function(spark, rule, cases)
