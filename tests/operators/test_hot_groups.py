"""Test that skew-aware operators match their naive equivalents and distribute hot keys."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluicebox.operators import aggregates, bloom, components, timeline
from sluicebox.operators.aggregates import ordered_string_agg
from sluicebox.operators.dedupe import keep_first, keep_last
from sluicebox.operators.joins import lookup_join, salted_join
from sluicebox.operators.ranking import add_running_aggregates, top_n_per_key
from sluicebox.operators.timeline import aggregate_events_as_of
from tests.support.compare import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which two thirds have key 0 and one sixth have a null key."""
    key = F.when(F.col("id") % 6 < 4, 0).when(F.col("id") % 6 == 4, F.col("id") % 50)
    return spark.range(6_000, numPartitions=5).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


def max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key bigint, label string"
    )
    result = salted_join(skewed, right_df, ["key"], ["id"], how, rows_per_salt=50)
    assert_rows_equal(result, collect_rows(skewed.join(right_df, "key", how)))
    assert max_partition_fraction(result) < 0.4


def test_profile_daily_keys_flags_days_with_hot_keys_or_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(aggregates, "MIN_TASK_ROWS", 5)
    balanced_day, skewed_day, duplicates_day = (date(2025, 1, day) for day in (1, 2, 3))
    keys_by_day = {
        balanced_day: [1, 1, 2, *[None] * 9],
        skewed_day: [*[0] * 6, *range(1, 20)],
        duplicates_day: [1, 2] * 2,
    }
    rows = [(day, key) for day, keys in keys_by_day.items() for key in keys]
    df = spark.createDataFrame([*rows, (None, 1)], "day date, key int")
    assert aggregates.profile_daily_keys(df, ["key", "day"], "day") == (
        {balanced_day: 3},
        {skewed_day, duplicates_day},
    )


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = spark.createDataFrame([(None,), ("a",)], "key string")
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("a", "A")], "code string, label string"
    )
    assert_rows_equal(
        lookup_join(df, "key", lookup_df, "code", {"name": "label"}),
        [(None, None), ("a", "A")],
    )
    null_safe_df = lookup_join(
        df, "key", lookup_df, "code", {"name": "label"}, null_safe=True
    )
    assert_rows_equal(null_safe_df, [(None, "none"), ("a", "A")])


def test_running_aggregates_match_window_functions(skewed, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected = skewed.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    result = add_running_aggregates(
        skewed, ["key"], [F.desc("id")], {"total": "value"}, {"peak": "value"}
    )
    assert_rows_equal(result, collect_rows(expected))
    assert max_partition_fraction(result) < 0.25


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_key(skewed, ["key"], ["id"], 2, "place").filter("key = 0")
    assert_rows_equal(top_df.select("id", "place"), [(0, 1), (1, 2)])
    top_df.explain()
    assert "Partial" in capsys.readouterr().out


def test_ordered_string_agg_preserves_order_across_chunks(spark):
    ids = random.Random(1).sample(range(-(10**8), 10**8), 500)
    df = spark.createDataFrame(
        [("k", row_id) for row_id in ids], "key string, id bigint"
    )
    result = ordered_string_agg(
        df, ["key"], ["id"], {"ids": df.id.cast("string")}, ",", {"above": df.id > 0}
    )
    assert_rows_equal(
        result,
        [("k", ",".join(map(str, sorted(ids))), sum(row_id > 0 for row_id in ids))],
    )


def test_deduplication_drops_or_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", None), ("a", 3)], "key string, seq int"
    )
    assert_rows_equal(keep_first(df, ["key"], ["seq"]), [("a", None)])
    assert_rows_equal(
        keep_last(df, ["key"], ["seq"], null_is_key=True), [(None, 2), ("a", 3)]
    )
    assert_rows_equal(keep_last(df, ["key"], ["seq"], count_as="rows"), [("a", 3, 2)])


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 1)
    shuffled = random.Random(2).sample(range(2_000), 2_000)
    edges = [("shuffled", *pair) for pair in zip(shuffled, shuffled[1:])]
    edges += [("sorted", node, node + 1) for node in range(1_999)]
    edges += [("hub", node, 1_999) for node in range(2_000)]
    edges_df = spark.createDataFrame(edges, "scope string, a bigint, b bigint")
    expected = [
        (scope, node, 0)
        for scope in ("shuffled", "sorted", "hub")
        for node in range(1, 2_000)
    ]
    assert_rows_equal(
        components.connected_components(edges_df, "scope", "a", "b"), expected
    )


@pytest.mark.parametrize("quiet_matches", [0, 50, 10**6])
def test_as_of_aggregation_is_independent_of_skew_threshold(
    spark, monkeypatch, quiet_matches
):
    monkeypatch.setattr(timeline, "QUIET_LINK_MATCHES", quiet_matches)
    rng = random.Random(8)

    def sample_skewed_id():
        return int(rng.paretovariate(0.7))

    probes, events = (
        [("s", sample_skewed_id(), rng.randrange(9), n) for n in range(200)]
        for _ in "pe"
    )
    links = {("s", sample_skewed_id(), sample_skewed_id()) for _ in range(120)}
    expected = []
    for scope, owner, as_of, probe_id in probes:
        linked_events = [
            (ts, event_id)
            for _, address, ts, event_id in events
            if (scope, owner, address) in links
        ]
        if events_as_of := [event for event in linked_events if event[0] <= as_of]:
            expected.append((probe_id, len(events_as_of), max(events_as_of)[1]))
    result = aggregate_events_as_of(
        spark.createDataFrame(probes, ["scope", "owner", "at", "probe"]),
        spark.createDataFrame(sorted(links), ["scope", "owner", "address"]),
        spark.createDataFrame(events, ["scope", "address", "at", "event"]),
    )
    assert_rows_equal(result, expected)


def test_as_of_aggregation_avoids_join_explosion_on_hot_keys(spark):
    size, id_col = 20_000, F.col("id")
    skewed_key = F.when(id_col < size, 0).otherwise(id_col)
    df = spark.range(2 * size).select(F.lit("s"), skewed_key, id_col % size, id_col)
    # Owner 0 links to every address and address 0 to every owner: about 10 ** 9 pairs if joined.
    links_df = (
        spark.range(size - 1, 2 * size)
        .select(F.lit("s"), F.lit(0), skewed_key)
        .toDF("scope", "a", "b")
    )
    links_df = (
        links_df.union(links_df.select("scope", "b", "a"))
        .distinct()
        .toDF("scope", "owner", "address")
    )
    result = aggregate_events_as_of(
        df.toDF("scope", "owner", "at", "probe"),
        links_df,
        df.toDF("scope", "address", "at", "event"),
    )
    expected = [(ts, 2 * (ts + 1), size + ts) for ts in range(size)]
    assert_rows_equal(
        result, expected + [(size + ts, ts + 1, ts) for ts in range(size)]
    )


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(2**22, 510), (16, 4000), (1, 5000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    keys_df = spark.range(0, 5000, 10).selectExpr("int(id) AS narrower")
    splits = bloom.split_by_keys(spark.range(5000), ["id"], keys_df)
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_suspects
    )
