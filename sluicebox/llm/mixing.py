"""Resample sources to target weights, filling each source's token budget with whole documents.

Each source is first repeated for as many full epochs as its target allows. To fill the remaining
budget, documents are counted by exact length and a subset-sum solver sets a quota per length. A
source of n tokens has at most sqrt(2 n) + 1 distinct lengths, so this step stays small even for
very large sources. Within each length, the documents with the lowest seeded hash (``draw``) are
selected. The sampling plan has one cutoff per source and length, so applying it does not shuffle
documents as long as the plan can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, case_when, named, fill_null
from sluicebox.llm.subset_sum import fit_budget
from sluicebox.operators.joins import salted_join
from sluicebox.operators.ranking import add_row_numbers, add_running_aggregates
from sluicebox.session import run_concurrently
from sluicebox.storage import materialize

LENGTH_KEY = ["source", "size"]
BROADCAST_BYTES = 256 * 2**20
PLAN_ROW_BYTES = 160


@dataclass(frozen=True)
class SourceMix:
    """Allocate a budget of ``total_share`` times the corpus size across sources by weight.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the others by weight.

    Null is a valid source, and a null or negative size counts as 0. Rows with the same source, size
    and ID (including nulls) share a sampling hash but are counted individually: if they tie at the
    cutoff, only as many as fit are selected. Output is deterministic for a given input and ``seed``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, share or limit may be negative"
            )

    def counts(self, docs: DataFrame, size: ColumnLike) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row."""
        rows = materialize(self._drawn(docs, size).drop("row"))
        with_copies = self._with_copies(rows).withColumn("source", F.col("source.name"))
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame, size: ColumnLike) -> DataFrame:
        """Return the resampled corpus with all input columns and one row per sampled copy."""
        rows = self._with_copies(self._drawn(docs, size))
        return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
            "row.*"
        )

    def _drawn(self, docs: DataFrame, size: ColumnLike) -> DataFrame:
        return docs.select(
            F.struct("*").alias("row"),
            named(self.id_column).alias("doc_id"),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(named(self.source_column).cast("string").alias("name")).alias(
                "source"
            ),
            F.greatest(as_column(size).cast("bigint"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(self.seed), named(self.id_column)).alias("draw"),
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        draw_counts = materialize(rows.groupBy(*LENGTH_KEY, "draw").count())
        quotas, cumulative_counts = run_concurrently(
            rows.sparkSession,
            lambda: self._quotas(draw_counts),
            lambda: add_running_aggregates(
                draw_counts, LENGTH_KEY, ["draw"], sums={"through": "count"}
            ),
        )
        row_bytes = PLAN_ROW_BYTES + 2 * fill_null(F.octet_length("source.name"), 0)
        (plan_bytes,) = quotas.agg(fill_null(F.sum(row_bytes), 0)).first()

        def join_on_length_key(left: DataFrame, right: DataFrame) -> DataFrame:
            if plan_bytes <= BROADCAST_BYTES:
                return left.join(F.broadcast(right), LENGTH_KEY, "left")
            return salted_join(left, right, LENGTH_KEY, ["draw"], "left")

        surplus = F.col("through") - F.col("quota")
        cutoffs = (
            join_on_length_key(cumulative_counts, quotas)
            .filter(surplus < F.col("count"))
            .groupBy(LENGTH_KEY)
            .agg(F.max("draw").alias("cutoff"), F.max(surplus).alias("surplus"))
        )
        plan = materialize(quotas.join(cutoffs, LENGTH_KEY, "left"))
        extra_copy = F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
        with_copies = join_on_length_key(rows, plan).withColumn(
            "copies", F.col("epochs") + extra_copy
        )
        return (
            with_copies
            if plan.filter("surplus > 0").isEmpty()
            else _trim_surplus(with_copies)
        )

    def _quotas(self, draw_counts: DataFrame) -> DataFrame:
        """Compute the full ``epochs`` and the ``quota`` of extra documents per source and length."""
        length_counts = materialize(
            draw_counts.groupBy(LENGTH_KEY).agg(F.sum("count").alias("documents"))
        )
        source_size = F.sum(F.col("size") * F.col("documents")).alias("source_size")
        targets = self._targets(
            materialize(
                self._weighted(length_counts.groupBy("source").agg(source_size))
            )
        )
        epochs = fill_null(F.floor(F.try_divide("target", "source_size")), 0).cast(
            "int"
        )
        with_targets = length_counts.join(
            targets.withColumn("epochs", epochs), "source"
        )
        seed = self.seed

        def add_quota(group: pa.Table) -> pa.Table:
            group = group.sort_by("size")
            (first_row,) = group.slice(0, 1).to_pylist()
            budget = round(
                first_row["target"] - first_row["epochs"] * first_row["source_size"]
            )
            sizes = group["size"].to_numpy()
            counts = group["documents"].to_numpy()
            return group.append_column(
                "quota", pa.array(fit_budget(sizes, counts, budget, seed))
            )

        schema = f"{with_targets.schema.toDDL()}, quota bigint"
        return materialize(
            with_targets.groupBy("source").applyInArrow(add_quota, schema)
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        name = F.col("source.name")
        if isinstance(self.weights, Mapping):
            cases = (
                (name.eqNullSafe(key), float(value))
                for key, value in self.weights.items()
            )
            return sources.withColumn("weight", case_when(cases, 0.0))
        keyed_sources = sources.withColumn("corpus", F.lit(0))
        numbered = add_row_numbers(
            keyed_sources, ["corpus"], [name.asc_nulls_last()], "number"
        )
        index = ((F.col("number") - 1) % len(self.weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(value) for value in self.weights])[index]
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by raising tokens per unit weight until uncapped sources fill the budget."""
        cap = F.col("source_size") * self.max_epochs
        weight = F.col("weight")
        scale = 0.0
        while True:
            is_capped = weight * scale >= cap
            sum_exprs = (
                F.col("source_size"),
                F.when(is_capped, cap),
                F.when(~is_capped, weight),
            )
            total, allocated, uncapped_weight = sources.agg(
                *(fill_null(F.sum(x), 0) for x in sum_exprs)
            ).first()
            next_scale = (
                (total * self.total_share - allocated) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale:
                target = F.least(cap.cast("double"), weight * scale)
                return sources.select("source", "source_size", target.alias("target"))
            scale = next_scale


def _trim_surplus(df: DataFrame) -> DataFrame:
    """Remove the ``surplus`` copies where rows tied at the cutoff exceed the quota.

    Only tied rows are shuffled. A materialized unique ID breaks ties between identical rows, so
    row numbering stays distributed even under heavy skew.
    """
    is_tied = F.col("draw").eqNullSafe(F.when(F.col("surplus") > 0, F.col("cutoff")))
    sort_keys = {
        "row_hash": F.xxhash64(F.struct(*df.columns).cast("string")),
        "serial": F.monotonically_increasing_id(),
    }
    tied = materialize(df.filter(is_tied).withColumns(sort_keys))
    copies = F.col("copies") - (F.col("number") <= F.col("surplus")).cast("int")
    adjusted = add_row_numbers(tied, LENGTH_KEY, list(sort_keys), "number").withColumn(
        "copies", copies
    )
    return df.filter(~is_tied).union(adjusted.select(df.columns))
