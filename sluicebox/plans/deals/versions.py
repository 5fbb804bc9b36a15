"""Select the latest version of each deal and maintain the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.dedupe import keep_last
from sluicebox.sinks.incremental import BatchTable, MergedTable
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table


def current_deals(deals: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each deal, projected to its keys and ``columns`` if given.

    Null update times sort as oldest; on a tie, the last version to arrive is kept.
    """
    versions = (
        deals.select("deal_id", "update_time", "row_seq", *columns)
        if columns
        else deals
    )
    return keep_last(versions, ["deal_id"], ["update_time", "row_seq"])


def deal_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 4,
) -> DataFrame:
    """Upsert new versions into the current deals table in ``increments`` batches, in arrival order.

    The high-water mark is the highest merged row_seq, so a later run or a restart reads only newer
    rows. Late-arriving stale versions are ignored, and rows without a deal id are quarantined.
    """
    out = Output.open(spark, output_dir)
    deals = read_table(spark, data_dir, "deals")
    table = MergedTable(
        spark, out.path("current_deals"), deals.schema, ["deal_id"], current_deals
    )
    quarantine = BatchTable(spark, out.path("deals_without_id"))

    upper_bounds = _compute_increment_bounds(
        _filter_by_sequence_range(deals, after=table.progress()), increments
    )
    if upper_bounds:
        new_rows = _filter_by_sequence_range(
            deals,
            after=max(quarantine.batches(), default=None),
            through=upper_bounds[-1],
        )
        quarantine.append(new_rows.filter(F.col("deal_id").isNull()), upper_bounds[-1])
    for upper_bound in upper_bounds:
        table.upsert(
            _filter_by_sequence_range(
                deals, after=table.progress(), through=upper_bound
            ),
            upper_bound,
        )
    return table.read().select(
        "deal_id", "row_seq", "tenant", "status", "stage_id", "amount", "update_time"
    )


def _filter_by_sequence_range(
    deals: DataFrame, after: int | None, through: int | None = None
) -> DataFrame:
    filtered = deals if after is None else deals.filter(F.col("row_seq") > after)
    return filtered if through is None else filtered.filter(F.col("row_seq") <= through)


def _compute_increment_bounds(deals: DataFrame, increments: int) -> list[int]:
    min_seq, max_seq = deals.agg(F.min("row_seq"), F.max("row_seq")).first()
    if min_seq is None:
        return []
    steps = range(1, increments + 1)
    return sorted(
        {min_seq + (max_seq - min_seq) * step // increments for step in steps}
    )
