"""Row numbers and running aggregates for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, fill_null
from sluicebox.storage import checkpoint


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike] | None = None,
    maxima: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per key, from the first row through the current row.

    A window over the keys would sort an entire group in one task. Instead, the data is
    range-partitioned evenly and each partition is aggregated independently. Groups that span
    partitions are then adjusted with an offset from the preceding partitions. The partitions are
    checkpointed so that all consumers and retried tasks see the same boundaries.
    """
    sums, maxima = sums or {}, maxima or {}
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    keyed_df = checkpointed.withColumn("_group", F.struct(*keys))

    window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("_carry")
    aggregates = {
        name: fill_null(F.sum(value).over(window), 0) + fill_null(offset[name], 0)
        for name, value in sums.items()
    }
    aggregates |= {
        name: F.greatest(F.max(value).over(window), offset[name])
        for name, value in maxima.items()
    }
    # Hash partitioning would send several ranges to one task and leave other tasks empty.
    repartitioned = keyed_df.repartitionById(
        max(checkpointed.rdd.getNumPartitions(), 1), "_slice"
    )
    with_offsets = repartitioned.join(
        _compute_partition_offsets(keyed_df, sums, maxima), ["_slice", "_group"], "left"
    )
    return with_offsets.withColumns(aggregates).drop("_slice", "_group", "_carry")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_column: str,
) -> DataFrame:
    """Add consecutive 1-based bigint row numbers per key, for groups of any size."""
    return add_running_aggregates(df, keys, order_by, sums={output_column: F.lit(1)})


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_column``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so a large
    group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)


def _compute_partition_offsets(
    keyed_df: DataFrame,
    sums: Mapping[str, ColumnLike],
    maxima: Mapping[str, ColumnLike],
) -> DataFrame:
    """Compute each partition's starting aggregates from the preceding partitions.

    Only the last group in a partition can continue into the next. Both broadcasts and both windows
    process one row per partition, regardless of table size.
    """
    last_groups = keyed_df.groupBy("_slice").agg(F.max("_group").alias("_group"))
    boundary_totals = (
        keyed_df.join(F.broadcast(last_groups), ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    offsets = F.struct(
        *(F.sum(name).over(window).alias(name) for name in sums),
        *(F.max(name).over(window).alias(name) for name in maxima),
    )
    with_next = boundary_totals.withColumn(
        "_next", F.lead("_slice").over(Window.orderBy("_slice"))
    )
    return F.broadcast(
        with_next.select("_next", "_group", offsets).toDF("_slice", "_group", "_carry")
    )
