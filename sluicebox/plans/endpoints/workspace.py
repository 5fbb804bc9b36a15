"""Load teams and tasks from the work management tool."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays, cells
from sluicebox.functions.base import fill_null
from sluicebox.functions.flatten import Flattener
from sluicebox.functions.text import collapse_controls
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.documents import STRING, TEXT
from sluicebox.session import run_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources import pages
from sluicebox.storage import cached, materialize

# Endpoint to entity name, in parent-to-child order. Each endpoint is fetched once per parent id.
LEVELS = {
    "teams": "team",
    "spaces": "space",
    "folders": "folder",
    "lists": "list",
    "tasks": "task",
}
NO_MEMBER = "Não especificado"

_NODE_SCHEMA = {"id": TEXT, "name": TEXT}
_TEAM_SCHEMA = {
    **_NODE_SCHEMA,
    "members": [{"id": TEXT, "username": TEXT, "email": TEXT}],
    "user_ids": [STRING],
}


def workspace_hierarchy_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned flat table per level, and join each task to its list, folder, space and team.

    Tasks with an ancestor that was never fetched are excluded from the result;
    ``child_fetch_backlog`` lists the pending fetches.
    """
    out = Output.open(spark, output_dir)
    pages_df = pages.read_pages(spark, data_dir, *LEVELS)
    parsed_df = pages.records(
        pages_df, list(LEVELS), _NODE_SCHEMA, pages.SNAKE_CASE_STYLE
    ).select(
        F.col("endpoint").alias("table_name"),
        "tenant",
        "parent_id",
        "page_id",
        "pos",
        "record.id",
        collapse_controls("record.name").alias("name"),
        cells.transform_string_cells("cells", collapse_controls).alias("cells"),
    )
    with cached(parsed_df.sortWithinPartitions("table_name")) as records:
        node_key = ["table_name", "tenant", "id"]
        nodes, _ = run_concurrently(
            spark,
            lambda: materialize(
                keep_first(records.drop("cells"), node_key, ["page_id", "pos"])
            ),
            lambda: out.csv_per_table(records, ["tenant", "parent_id"], list(LEVELS)),
        )
    return _join_task_hierarchy(nodes)


def team_member_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the team-to-user mapping and one row per team member, keeping teams with no members.

    Writes ``team_users`` and ``team_members``, which includes all team and member fields. Returns
    the main columns of ``team_members``.
    """
    out = Output.open(spark, output_dir)
    numbered_members = F.transform(
        "record.members", lambda member, i: member.withField("no", i + 1)
    )
    flattened_members = pages.map_records(
        _make_member_flattener, pa.list_(cells.CELLS_TYPE)
    )
    pages_df = pages.read_pages(spark, data_dir, "teams").withColumn(
        "flat", flattened_members
    )
    parsed_df = pages.zip_records_with_cells(
        pages_df, _TEAM_SCHEMA, pages.resolve_envelopes("teams")
    ).select(
        "page_id",
        "pos",
        "tenant",
        collapse_controls("record.id").alias("team_id"),
        collapse_controls("record.name").alias("team_name"),
        F.array_compact(numbered_members).alias("members"),
        F.array_compact("record.user_ids").alias("user_ids"),
        "cells",
    )
    member = F.col("member")
    username = F.when(member.isNull(), NO_MEMBER).otherwise(
        collapse_controls(member["username"])
    )
    with cached(parsed_df) as teams:
        members = teams.select(
            "*", F.posexplode_outer("members").alias("index", "member")
        ).select(
            "page_id",
            "pos",
            "tenant",
            fill_null(member["no"], 0).alias("member_no"),
            "team_id",
            "team_name",
            collapse_controls(member["id"]).alias("member_id"),
            username.alias("member_username"),
            collapse_controls(member["email"]).alias("member_email"),
            arrays.join_non_null("user_ids", ", ").alias("user_ids"),
            F.get("cells", fill_null("index", 0)).alias("cells"),
        )
        team_users = teams.select(
            "tenant", "team_id", F.explode("user_ids").alias("user_id")
        )
        out.table(team_users, "team_users")
        return out.whole_records(members, "team_members")


def _make_member_flattener(envelope: pages.Envelope) -> Callable[[object], list | None]:
    """Return a function that flattens a team to one row per member, or one row if it has none."""
    flatten = Flattener(envelope.style)

    def flatten_team(team: object) -> list | None:
        if not isinstance(team, dict):
            return None
        raw_members = (
            team.pop("members") if isinstance(team.get("members"), list) else []
        )
        members = [member for member in raw_members if isinstance(member, dict)] or [{}]
        return [flatten({"team": team, "member": member}) for member in members]

    return flatten_team


def _join_task_hierarchy(nodes: DataFrame) -> DataFrame:
    """Join the hierarchy levels top-down, so the large tasks table is joined only once."""
    hierarchy_df, parent_entity = None, "root"
    for endpoint, entity in LEVELS.items():
        level_df = (
            nodes.filter(F.col("table_name") == endpoint)
            .select("tenant", "parent_id", "id", "name")
            .toDF("tenant", f"{parent_entity}_id", f"{entity}_id", f"{entity}_name")
        )
        hierarchy_df = (
            level_df
            if hierarchy_df is None
            else level_df.join(hierarchy_df, ["tenant", f"{parent_entity}_id"])
        )
        parent_entity = entity
    entities_bottom_up = reversed(LEVELS.values())
    return hierarchy_df.select(
        "tenant",
        *(
            f"{entity}_{field}"
            for entity in entities_bottom_up
            for field in _NODE_SCHEMA
        ),
    )
