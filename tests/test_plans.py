"""Verify that physical plans retain the properties the jobs rely on at scale."""

import os
import re

import pytest
from pyspark import SparkContext

from sluicebox.jobs import discover_jobs
from sluicebox.operators import wide
from sluicebox.plans.deals.repairs import parse_agents
from sluicebox.sources.tables import read_table, repartition_if_small

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys, settings, monkeypatch):
    """Return a function that gets a job's formatted physical plan by job name."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    # With a parallelism of 1, even the small test tables have an input split per core.
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)

    def explain(name: str) -> str:
        JOBS[name](spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("deal_enrichment", 0),
        ("deal_custom_field_decode", 0),
        ("deal_json_column_expand", 0),
        ("swapped_column_repair", 0),
        ("ad_demographic_rollup", 1),
        ("approx_column_cardinality", 1),
        ("payload_shallow_flatten", 1),
    ],
)
def test_shuffle_count_is_within_limit(plan_of, name, most):
    assert count_shuffles(plan_of(name)) <= most


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of("recent_deals_export")
    assert "GreaterThan(add_time," in plan
    assert "products" not in plan and "custom_fields" not in plan


@pytest.mark.parametrize(
    "name", ["run_audit_summary", "record_id_audit", "child_fetch_backlog"]
)
def test_json_is_parsed_once_and_python_udf_receives_only_parse_failures(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    (udf_input,) = re.findall(r"Arguments: \[apply\((.*)", plan)
    assert udf_input.startswith("CASE WHEN isnull(_document")


def test_parse_agents_does_not_shuffle_or_broadcast(spark, cluster_like, capsys):
    parse_agents(
        read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "deals")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_schemaless_payloads_are_flattened_in_single_arrow_pass(plan_of):
    plan = plan_of("payload_shallow_flatten")
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["deal_enrichment", "swapped_column_repair", "column_type_inference"]
)
def test_unbounded_tables_are_not_broadcast_without_size_check(
    plan_of, cluster_like, name
):
    assert "Broadcast" not in plan_of(name)


def test_repartitions_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=cores)
    assert repartition_if_small(large_df, "id") is large_df
    assert (
        repartition_if_small(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_collect_names_enforces_column_limit(spark, monkeypatch):
    monkeypatch.setattr(wide, "WIDEST_TABLE", 5)
    assert wide.collect_names(spark.range(5)) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError, match="more than 5 columns"):
        wide.collect_names(spark.range(10**12))
