"""Skew-aware as-of joins between events and point-in-time lookups.

A *probe* is a point-in-time lookup, such as a deal's close time, for an *owner*. *Links* map owners
to *addresses*, the join key of *events*. A plain join would produce every probe-event pair for a
hot owner and address, so skewed links use running aggregates over a timeline instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.columns import union_tagged
from sluicebox.operators.ranking import add_running_aggregates
from sluicebox.session import map_concurrently
from sluicebox.storage import materialize

# A link is skewed if probe count * event count exceeds this. Both strategies give the same result.
QUIET_LINK_MATCHES = 1_000

_OWNER_KEYS = ["scope", "owner"]
_ADDRESS_KEYS = ["scope", "address"]
_LINK_KEYS = ["scope", "owner", "address"]


def aggregate_events_as_of(
    probes: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the event count and latest event as of each probe, across its owner's addresses.

    The inputs should be materialized. They are read more than once, and Spark only splits skewed
    join partitions when both sides are plain scans.

    Args:
        probes: ``scope``, ``owner``, ``at`` and a unique ``probe``.
        links: the distinct pairs of ``owner`` and ``address`` in each ``scope``.
        events: ``scope``, ``address``, a non-null ``at`` and a unique ``event``, which breaks ties.

    Returns:
        ``probe``, ``events`` and ``latest``, for probes with at least one matching event.
    """
    link_counts = materialize(_count_rows_per_link(probes, links, events))
    is_skewed = F.col("probes") > QUIET_LINK_MATCHES / F.col("events")
    matches = _aggregate_by_join(probes, link_counts.filter(~is_skewed), events)
    if not link_counts.filter(is_skewed).isEmpty():
        matches = matches.unionByName(
            _aggregate_by_timeline(probes, link_counts.filter(is_skewed), events)
        )
    return matches.groupBy("probe").agg(
        F.sum("events").alias("events"), F.max("latest")["event"].alias("latest")
    )


def _count_rows_per_link(
    probes: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Return probe and event counts for the links that have both."""
    counts = [
        probes.groupBy(*_OWNER_KEYS).agg(F.count("*").alias("probes")),
        events.groupBy(*_ADDRESS_KEYS).agg(F.count("*").alias("events")),
    ]
    probe_counts, event_counts = map_concurrently(
        links.sparkSession, materialize, counts
    )
    return links.join(probe_counts, _OWNER_KEYS).join(event_counts, _ADDRESS_KEYS)


def _aggregate_by_join(
    probes: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    return (
        probes.withColumnRenamed("at", "asked_at")
        .join(links.select(*_LINK_KEYS), _OWNER_KEYS)
        .join(events, _ADDRESS_KEYS)
        .filter(F.col("at") <= F.col("asked_at"))
        .select(
            "probe", F.lit(1).alias("events"), F.struct("at", "event").alias("latest")
        )
    )


def _aggregate_by_timeline(
    probes: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Union probes and events, order them by time, and return the running aggregates at each probe.

    Only the smaller side of each link is replicated: either the owner's probes to the address's
    timeline, or the address's events to the owner's timeline.
    """
    by_address = links.filter(F.col("probes") <= F.col("events")).select(*_LINK_KEYS)
    by_owner = links.filter(F.col("probes") > F.col("events")).select(*_LINK_KEYS)
    entries = union_tagged(
        {
            "event at home": events.join(by_address, _ADDRESS_KEYS, "left_semi"),
            "event visiting": events.join(by_owner, _ADDRESS_KEYS).drop("address"),
            "probe at home": probes.join(by_owner, _OWNER_KEYS, "left_semi"),
            "probe visiting": probes.join(by_address, _OWNER_KEYS).drop("owner"),
        },
        "kind",
    )
    is_event = F.col("kind").startswith("event")
    timelines = add_running_aggregates(
        entries,
        keys=_LINK_KEYS,
        # Events sort before probes on ties, so the as-of bound is inclusive. The hash lets rows
        # with equal timestamps be split across partitions.
        order_by=["at", ~is_event, F.xxhash64("event", "probe")],
        sums={"events": is_event.cast("int")},
        maxima={"latest": F.when(is_event, F.struct("at", "event"))},
    )
    return timelines.filter(~is_event & (F.col("events") > 0)).select(
        "probe", "events", "latest"
    )
