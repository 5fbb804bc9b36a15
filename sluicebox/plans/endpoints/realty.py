"""Export service records and property owners from the real estate systems."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.cells import CELLS_TYPE
from sluicebox.functions.flatten import Flattener, FlattenStyle
from sluicebox.functions.json_text import scalar_text
from sluicebox.functions.variants import json_type
from sluicebox.operators import wide
from sluicebox.operators.documents import ANY, NUMBER, TEXT, OneOrMany
from sluicebox.operators.nested import explode_with_position
from sluicebox.operators.ranking import add_running_aggregates
from sluicebox.sinks.output import Output
from sluicebox.sources import pages
from sluicebox.storage import cached, checkpoint

# Allowed purpose, status and phase codes; every combination is exported.
SERVICE_FILTERS = {
    "finalidade": range(1, 3),
    "situacao": range(0, 4),
    "fase": range(1, 7),
}
JSON_LISTS_STYLE = FlattenStyle(lists="json")
# Owner tables in parent-to-child order, each mapped to the field that holds its child rows.
OWNER_LEVELS = {
    "proprietarios": "proprietarios_beneficiarios",
    "proprietarios_beneficiarios": "contratos",
    "proprietarios_contratos": None,
}

_SERVICE_SCHEMA = {
    "codigo": TEXT,
    **dict.fromkeys(SERVICE_FILTERS, NUMBER),
    "lead": {"nome": TEXT},
    "imoveisnegocio": [{"valorcomissao": ANY}],
}
_ACTIVITIES_SCHEMA = {
    "codigo": TEXT,
    "atividades": [OneOrMany({"tipo": TEXT, "data": TEXT})],
}
_OWNER_ROWS_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "nome": pa.string(), "cells": CELLS_TYPE})
)


def service_commission_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export service records matching ``SERVICE_FILTERS``, with their total property commission.

    Writes the CSV table ``services``, with objects flattened and arrays kept as JSON.
    """
    services_df = pages.read_page_records(
        spark, data_dir, "atendimentos", _SERVICE_SCHEMA, JSON_LISTS_STYLE
    )
    record = F.col("record")
    for field, allowed_values in SERVICE_FILTERS.items():
        services_df = services_df.filter(record[field].isin(*allowed_values))
    export_df = checkpoint(
        services_df.select(
            "page_id",
            "pos",
            "tenant",
            "record.codigo",
            *(record[field].cast("int").alias(field) for field in SERVICE_FILTERS),
            record["lead"]["nome"].alias("lead_nome"),
            _sum_commission(record["imoveisnegocio"]).alias("valor_comissao"),
            "cells",
        )
    )
    wide_df = wide.build_wide_table(export_df, keep=["tenant", "valor_comissao"])
    Output.open(spark, output_dir).csv(wide_df, "services")
    return export_df.drop("cells")


def service_activity_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode all service record activities, including those in nested arrays, into one table.

    Each record's activities are numbered consecutively from 1. Writes all activity fields to the
    table ``activities`` and returns the main ones.
    """
    activity_cells = pages.map_records(_make_activity_flattener, pa.list_(CELLS_TYPE))
    pages_df = pages.read_pages(spark, data_dir, "atendimentos").withColumn(
        "flat", activity_cells
    )
    services_df = pages.zip_records_with_cells(
        pages_df, _ACTIVITIES_SCHEMA, pages.resolve_envelopes("atendimentos")
    )
    activity_array = F.array_compact(F.flatten("record.atividades"))
    activities_df = explode_with_position(
        services_df, activity_array, "activity", "activity_no"
    ).select(
        "page_id",
        "pos",
        "tenant",
        "activity_no",
        "record.codigo",
        "activity.tipo",
        F.col("activity.data").alias("activity_date"),
        F.get("cells", F.col("activity_no") - 1).alias("cells"),
    )
    return Output.open(spark, output_dir).whole_records(activities_df, "activities")


def owner_contract_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize owners, their beneficiaries and their contracts into three linked CSV tables.

    The source provides no ids, so surrogate keys are assigned per tenant and table, starting at 1
    in arrival order. Returns the rows of all three tables with their ids and names.
    """
    pages_df = pages.read_pages(spark, data_dir, "proprietarios")
    owner_trees = pages.map_records(
        _make_owner_flattener,
        _OWNER_ROWS_TYPE,
        pages.resolve_envelopes("proprietarios"),
    )
    nodes_df = (
        explode_with_position(
            pages_df.withColumn("trees", owner_trees), "trees", "tree"
        )
        .select("tenant", "page_id", "pos", F.posexplode("tree").alias("step", "node"))
        .select("tenant", "page_id", "pos", "step", "node.*")
    )
    # In document order, a row's id is the running count at its level and its parent's id is the
    # running count at the parent level, which avoids a join.
    level = F.col("level")
    level_indicators = {
        table: (level == index).cast("int") for index, table in enumerate(OWNER_LEVELS)
    }
    with cached(nodes_df):
        numbered_df = add_running_aggregates(
            nodes_df, ["tenant"], ["page_id", "pos", "step"], sums=level_indicators
        )
    rows_df = checkpoint(
        numbered_df.select(
            "tenant",
            F.get(F.lit(list(OWNER_LEVELS)), level).alias("table_name"),
            F.get(F.array(*level_indicators), level).alias("row_id"),
            F.get(F.array(*level_indicators), level - 1).alias("parent_row_id"),
            "nome",
            "cells",
        )
    )
    output = Output.open(spark, output_dir)
    output.csv_per_table(
        rows_df, ["tenant", "row_id", "parent_row_id"], list(OWNER_LEVELS)
    )
    return rows_df.drop("cells")


def _sum_commission(properties: Column) -> Column:
    """Sum the commissions, returning 0 rather than a partial sum if any entry is invalid."""

    def is_invalid(entry: Column) -> Column:
        return entry.isNull() | ~json_type(entry["valorcomissao"]).isin(
            "number", "null"
        )

    total = arrays.total(F.transform(properties["valorcomissao"], NUMBER))
    return F.when(F.exists(properties, is_invalid), 0.0).otherwise(total)


def _make_activity_flattener(envelope: pages.Envelope) -> Callable[[object], list]:
    """Return a function that flattens each activity of a service record into cells."""
    flatten = Flattener(envelope.style)

    def iter_activities(service: object) -> Iterator[object]:
        activities = service.get("atividades") if isinstance(service, dict) else None
        for item in activities if isinstance(activities, list) else ():
            yield from item if isinstance(item, list) else [item]

    return lambda service: [
        flatten(item) for item in iter_activities(service) if isinstance(item, dict)
    ]


def _make_owner_flattener(envelope: pages.Envelope) -> Callable[[object], list | None]:
    """Return a function that flattens an owner and its descendants into rows in document order."""
    flatten = Flattener(envelope.style)
    child_fields = list(OWNER_LEVELS.values())

    def walk(node: dict, level: int) -> Iterator[tuple]:
        children = node.pop(child_fields[level], None)
        yield level, scalar_text(node.get("nome")), flatten(node)
        for child in children if isinstance(children, list) else ():
            if isinstance(child, dict):
                yield from walk(child, level + 1)

    return lambda owner: list(walk(owner, 0)) if isinstance(owner, dict) else None
