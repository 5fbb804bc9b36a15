"""Webhook event expressions shared by batch and streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.dates import utc_date

LATENESS_THRESHOLD = timedelta(hours=24)


def event_day() -> Column:
    """Return the UTC date of ``occurred_at``, falling back to ``received_at`` if it is null."""
    return utc_date(F.coalesce("occurred_at", "received_at"))


def is_late() -> Column:
    """Check whether an event was received more than LATENESS_THRESHOLD after it occurred."""
    # Use epoch microseconds, because timestamp subtraction depends on DST in the session time zone.
    delay_micros = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    return delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
