"""Rebuild each deal's stage history from its fetched versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.dedupe import keep_last
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.sinks.output import Output
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize


def deal_stage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intervals each deal spent in a stage and status, with start time and duration.

    Versions are ordered by update time, including late-arriving ones; on a tie, the last to arrive
    is kept. Re-entering a stage starts a new interval, and the last interval is open-ended.
    Overwrites the ``stage_history`` table.
    """
    state = F.struct("stage_id", "status").alias("state")
    deals = read_table(spark, data_dir, "deals")
    versions = deals.select("deal_id", "update_time", "row_seq", "tenant", state)
    intervals = _build_stage_intervals(
        materialize(keep_last(versions, ["deal_id", "update_time"], ["row_seq"]))
    )

    codes = CodeLookup.read(spark, data_dir)
    labelled = codes.attach(intervals, "stage", "state.stage_id", label="label")
    duration_micros = F.unix_micros("left_at") - F.unix_micros("update_time")
    history = labelled.select(
        "deal_id",
        F.col("stay_no").cast("int"),
        "tenant",
        "state.stage_id",
        F.coalesce("label", "state.stage_id").alias("stage_name"),
        "state.status",
        F.col("before.stage_id").alias("previous_stage_id"),
        F.col("update_time").alias("entered_at"),
        "left_at",
        F.call_function("div", duration_micros, F.lit(1_000_000)).alias("stay_seconds"),
        (F.col("next_version_no") - F.col("version_no")).alias("versions"),
    )
    return Output.open(spark, output_dir).table(history, "stage_history")


def _build_stage_intervals(versions: DataFrame) -> DataFrame:
    """Return each interval's first version, previous state (``before``) and next interval's start.

    Uses row numbers and self-joins instead of lag/lead, since a window would sort all versions of a
    frequently updated deal in one task.
    """
    numbered = materialize(
        add_row_numbers(versions, ["deal_id"], ["update_time"], "version_no")
    )
    previous = numbered.selectExpr(
        "deal_id", "version_no + 1 AS version_no", "state AS before"
    )
    # The outer join adds a null-state row after each deal's last version to end its last interval.
    with_previous = numbered.join(previous, ["deal_id", "version_no"], "full")
    transitions = materialize(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("before")))
    )

    starts = materialize(
        add_row_numbers(transitions, ["deal_id"], ["version_no"], "stay_no")
    )
    ends = starts.selectExpr(
        "deal_id", "stay_no - 1", "update_time", "version_no"
    ).toDF("deal_id", "stay_no", "left_at", "next_version_no")
    return starts.join(ends, ["deal_id", "stay_no"])
