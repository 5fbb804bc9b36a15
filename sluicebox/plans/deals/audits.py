"""Data quality checks of deals against the code lookups they reference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.operators.columns import unpivot_to_cells
from sluicebox.operators.joins import salted_join
from sluicebox.plans.deals.versions import current_deals
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table

# Maps each deal column to the kind of code it references.
CODE_KINDS = {
    "funnel_id": "funnel",
    "stage_id": "stage",
    "owner_id": "user",
    "origin_id": "origin",
    "lost_reason_id": "lost_reason",
}
STAGE_CANDIDATES = (
    "funnel_id",
    "owner_id",
    "stage_id",
    "lost_reason_id",
    "channel_id",
    "products_count",
)
# A column references a lookup if at least this many distinct values match, or more than this ratio.
MIN_MATCH_COUNT = 3
MIN_MATCH_RATIO = 0.2


def orphan_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned codes and contact ids in deals, with counts of the affected deals.

    These values are missing from their lookup, so the exports cannot resolve them to names.
    """
    deals = read_table(spark, data_dir, "deals")
    contacts = read_table(spark, data_dir, "contacts").select("contact_id").distinct()
    with_contact = deals.dropna(subset="contact_id")
    unmatched = salted_join(
        with_contact, contacts, ["contact_id"], ["row_seq"], "left_anti"
    )
    unknown_contacts = _count_affected_deals(
        unpivot_to_cells(unmatched, ["contact_id"], ["deal_id"])
    )
    return find_orphan_codes(deals, CodeLookup.read(spark, data_dir), CODE_KINDS).union(
        unknown_contacts
    )


def stage_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the stage column in each tenant's deals by its overlap with the stage codes.

    Tenants rename and reuse fields, so detection relies on values rather than column names.
    """
    deals = read_table(spark, data_dir, "deals")
    stages = CodeLookup.read(spark, data_dir).of("stage").select("code")
    return find_code_column(deals, STAGE_CANDIDATES, stages, "tenant")


def stage_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each funnel's stages in order, with duplicate order numbers, gaps and open deals.

    The open deal totals show the impact of changing a misnumbered stage.
    """
    deals = current_deals(
        read_table(spark, data_dir, "deals"), "stage_id", "status", "amount"
    )
    open_totals = (
        deals.filter(F.col("status") == "open")
        .groupBy(F.col("stage_id").alias("code"))
        .agg(F.count("*").alias("open_deals"), F.sum("amount").alias("open_amount"))
    )
    stages = (
        CodeLookup.read(spark, data_dir)
        .of("stage")
        .dropna(subset=["parent_code", "order_nr"])
    )
    funnel_window = Window.partitionBy("parent_code").orderBy("order_nr", "code")
    order = F.col("order_nr")
    prev_order = F.lag(order).over(funnel_window)
    next_order = F.lead(order).over(funnel_window)
    return stages.join(open_totals, "code", "left").select(
        F.col("code").alias("stage_code"),
        F.col("parent_code").alias("funnel_code"),
        order,
        F.row_number().over(funnel_window).alias("stage_no"),
        (order.eqNullSafe(prev_order) | order.eqNullSafe(next_order)).alias(
            "duplicate_order"
        ),
        F.when(
            order.cast("bigint") - prev_order > 1, F.concat_ws("-", prev_order, order)
        ).alias("gap"),
        fill_null("open_deals", 0).alias("open_deals"),
        fill_null("open_amount", 0.0).alias("open_amount"),
    )


def find_orphan_codes(
    deals: DataFrame, codes: CodeLookup, kinds: Mapping[str, str]
) -> DataFrame:
    """Return the values of each column in ``kinds`` missing from its lookup, with deal counts."""
    used_codes = unpivot_to_cells(deals, list(kinds), ["deal_id"]).dropna(subset="cell")
    with_kind = used_codes.withColumn("kind", F.col("column_name")).replace(
        dict(kinds), subset="kind"
    )
    known_codes = codes.rows.select("kind", F.col("code").alias("cell"))
    return _count_affected_deals(
        with_kind.join(known_codes, ["kind", "cell"], "left_anti")
    )


def find_code_column(
    df: DataFrame, candidates: Sequence[str], codes: DataFrame, group_key: str
) -> DataFrame:
    """Measure the overlap of each candidate column's distinct values with ``codes``, per group.

    ``codes`` must be distinct. The first qualifying candidate in each group is flagged ``chosen``.
    """
    values = unpivot_to_cells(df, candidates, [group_key]).distinct()
    overlap = (
        values.join(codes.toDF("code"), F.col("cell") == F.col("code"), "left")
        .groupBy(group_key, "column_name")
        .agg(F.count("cell").alias("distinct_values"), F.count("code").alias("matches"))
        .withColumn("ratio", F.try_divide("matches", "distinct_values"))
    )
    qualifies = (F.col("matches") >= MIN_MATCH_COUNT) | (
        fill_null("ratio", 0.0) > MIN_MATCH_RATIO
    )
    rank = F.array_position(F.lit(list(candidates)), F.col("column_name"))
    best_rank = F.min(F.when(qualifies, rank)).over(Window.partitionBy(group_key))
    return overlap.withColumns(
        {"qualifies": qualifies, "chosen": rank.eqNullSafe(best_rank)}
    )


def _count_affected_deals(orphan_cells: DataFrame) -> DataFrame:
    return orphan_cells.groupBy("column_name", F.col("cell").alias("code")).agg(
        F.count("*").alias("deal_rows"), F.count_distinct("deal_id").alias("deals")
    )
