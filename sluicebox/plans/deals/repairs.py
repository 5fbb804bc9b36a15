"""Repair deal columns that arrive as serialized text or with their values swapped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.json_text import literal_to_json
from sluicebox.functions.text import matches, trim
from sluicebox.operators import wide
from sluicebox.operators.columns import columns_except
from sluicebox.operators.documents import (
    ANY,
    BOOLEAN,
    INTEGER,
    STRING,
    MapOf,
    with_json,
)
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

# Sales agent fields that are extracted into typed columns.
AGENT_FIELDS = {
    "id": INTEGER,
    "name": STRING,
    "email": STRING,
    "pic_hash": STRING,
    "active_flag": BOOLEAN,
}
NUMERIC_ID_PATTERN = r"[0-9]+(?:\.[0-9]*)?"


def deal_json_column_expand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the sales agent, stored as JSON or as a dictionary literal, into typed columns.

    Agents are parsed map-side to avoid a shuffle on the raw string, which many deals share.
    Writes ``deals`` with that string replaced by one column per field found in it.
    """
    deals = read_table(spark, data_dir, "deals")
    expanded = materialize(parse_agents(deals))

    base_columns = columns_except(deals, "sdr")
    pivoted = wide.pivot_map(expanded, "members", base_columns, "sdr_{}".format)
    Output.open(spark, output_dir).table(pivoted, "deals")
    return expanded.select(
        "row_seq", *columns_except(expanded, *base_columns, "members")
    )


def swapped_column_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap channel name and channel id back for the tenants whose export inverts them.

    The error comes from a tenant's field mapping, so the swap applies to all of its rows.
    """
    deals = read_table(spark, data_dir, "deals")
    channels = deals.select("row_seq", "tenant", "channel", "channel_id")
    return swap_if_inverted(channels, "channel", "channel_id", by="tenant")


def parse_agents(deals: DataFrame) -> DataFrame:
    """Replace the ``sdr`` string with typed columns and a ``members`` string map of all fields."""
    agent = F.col("agent")
    extra_keys = F.array_except(F.map_keys(agent), F.lit(list(AGENT_FIELDS)))
    return with_json(deals, "agent", literal_to_json(trim("sdr")), MapOf(ANY)).select(
        *columns_except(deals, "sdr"),
        agent.cast("map<string, string>").alias("members"),
        agent.isNotNull().alias("parsed"),
        *(
            parse(agent[field]).alias(f"sdr_{field}")
            for field, parse in AGENT_FIELDS.items()
        ),
        F.array_join(F.sort_array(extra_keys), ",").alias("sdr_extra_keys"),
    )


def swap_if_inverted(
    df: DataFrame, name_column: str, id_column: str, by: str
) -> DataFrame:
    """Swap the name and id columns in groups where most names are numeric and most ids are text.

    Adds a ``swapped`` flag indicating whether the row's group was swapped.
    """
    numeric_name_count = F.count_if(matches(name_column, NUMERIC_ID_PATTERN))
    non_numeric_id_count = F.count_if(~matches(id_column, NUMERIC_ID_PATTERN))
    is_inverted = F.least(numeric_name_count, non_numeric_id_count) * 2 > F.count("*")
    swap_flags = materialize(df.groupBy(by).agg(is_inverted.alias("swapped")))
    swap_exprs = {
        target: F.when(F.col("swapped"), F.col(source)).otherwise(F.col(target))
        for target, source in ((name_column, id_column), (id_column, name_column))
    }
    return (
        df.join(swap_flags, by, "left")
        .withColumns(swap_exprs)
        .select(*df.columns, "swapped")
    )
