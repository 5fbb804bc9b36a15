"""Helpers for capturing and inspecting the physical plans of executed queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Yield a list that is populated on exit with the plan nodes of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    baseline_id = get_last_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        nodes = store.planGraph(execution_id).allNodes()
        plans.append([nodes.apply(index).desc() for index in range(nodes.size())])


def count_plan_nodes(plans: list[list[str]], node_type: str) -> int:
    """Count the plan nodes of a given type, such as 'Exchange'."""
    return sum(node.split()[0] == node_type for plan in plans for node in plan)


def find_write_plans(plans: list[list[str]], table: str) -> list[list[str]]:
    """Return the plans that write the given table's files."""

    def is_write(node: str) -> bool:
        return "InsertIntoHadoopFsRelationCommand" in node and f"/{table}," in node

    return [plan for plan in plans if any(map(is_write, plan))]
