"""Tests for ad jobs: approximate quantile accuracy, deduplication and the stored daily table."""

import random
from bisect import bisect_left, bisect_right
from datetime import date

from sluicebox.operators import aggregates
from sluicebox.plans.ads.campaigns import campaign_cost_per_lead
from sluicebox.plans.ads.daily import DailyAdsTable, ad_incremental_restart
from sluicebox.plans.ads.social import ad_demographic_rollup, approx_spend_quantiles
from sluicebox.sinks.output import Output
from sluicebox.sources.codes import CodeLookup
from sluicebox.sources.tables import read_table
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.data import DataFolder, append_rows, read_parquet_rows
from tests.support.executions import count_plan_nodes, executed_plans, find_write_plans
from tests.support.plain import group_by, match


def check_quantiles(spark, data):
    valid_rows = [
        row for row in data.rows("ad_insights") if match(r"-?\d+(\.\d+)?", row["spend"])
    ]
    rows_by_account = group_by(valid_rows, lambda row: row["account_id"])
    result = approx_spend_quantiles(spark, data.path).collect()
    assert sorted(row.account_id for row in result) == sorted(rows_by_account)
    for row in result:
        spends = sorted(float(ad["spend"]) for ad in rows_by_account[row.account_id])
        assert (row.numbers, row.min_spend, row.max_spend) == (
            len(spends),
            spends[0],
            spends[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(spends, estimate) + 1, bisect_right(spends, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(spends)) for rank in ranks)
                <= 0.005 * len(spends) + 1
            )


def test_spend_quantiles(spark, data):
    check_quantiles(spark, data)


def test_spend_quantiles_for_account_spanning_multiple_files(spark, tmp_path):
    rng = random.Random(1)
    for file_index in range(6):
        spends = (f"{rng.lognormvariate(file_index, 2):.4f}" for _ in range(10_000))
        append_rows(
            tmp_path,
            "ad_insights",
            [{"account_id": 1, "spend": spend} for spend in spends],
        )
    check_quantiles(spark, DataFolder(tmp_path))


def test_removes_only_exact_duplicates(spark, tmp_path):
    base_row = {"campaign_name": "c", "date_start": date(2025, 1, 2), "spend": "1"}
    duplicate_groups = [
        [{}, {"actions": []}],
        [{"actions": [None]}, {"actions": [{}]}],
        [{"action_values": [{}]}],
        [{"age": "x"}],
        [{"gender": "x"}],
    ]
    rows = [base_row | overrides for group in duplicate_groups for overrides in group]
    append_rows(
        tmp_path, "ad_insights", [row | {"row_seq": i} for i, row in enumerate(rows)]
    )
    append_rows(tmp_path, "search_ad_rows", [])
    append_rows(tmp_path, "webhook_events", [])
    spend_df = campaign_cost_per_lead(spark, str(tmp_path)).select("social_spend")
    assert_rows_equal(spend_df, [(len(duplicate_groups),)])


def write_ads_tables(data_dir, ad_ids_by_day):
    base_row = {"account_id": 1, "age": "18-24", "gender": "f", "spend": "2"}
    rows = [
        base_row | {"date_start": date(2025, 1, day), "ad_id": ad_id}
        for day, ad_ids in ad_ids_by_day.items()
        for ad_id in ad_ids
    ]
    append_rows(
        data_dir, "ad_insights", [row | {"row_seq": i} for i, row in enumerate(rows)]
    )
    append_rows(data_dir, "crm_lookups", [])


def test_daily_rollup_and_write_use_one_shuffle_and_one_sort(spark, tmp_path):
    for _ in range(2):
        write_ads_tables(tmp_path, {1: [0, None]})
    write_ads_tables(tmp_path, {1: range(1, 20), 2: range(20)})
    with executed_plans(spark) as plans:
        totals_df = ad_incremental_restart(spark, str(tmp_path), str(tmp_path / "out"))
    first_run_plans = find_write_plans(plans, "ads_daily")[:1]
    assert (
        count_plan_nodes(first_run_plans, "Exchange"),
        count_plan_nodes(first_run_plans, "Sort"),
    ) == (1, 1)
    assert_rows_equal(
        totals_df.select("source_rows", "totalcost"), [(21, 42.0), (20, 40.0)]
    )


def test_output_files_stay_balanced_with_skewed_partition_and_hot_key(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(aggregates, "MIN_TASK_ROWS", 100)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_ads_tables(
        tmp_path, {1: range(3_900), 2: range(100), 3: [0] * 1_000 + [*range(1, 1_500)]}
    )
    totals_df = ad_incremental_restart(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(totals_df.select("source_rows"), [(3_900,), (100,), (2_499,)])

    large_day_row_counts, small_day_row_counts, hot_key_row_counts = (
        [len(read_parquet_rows(file)) for file in partition_dir.glob("*.parquet")]
        for partition_dir in sorted(
            (tmp_path / "out" / "ads_daily").glob("date_start=*")
        )
    )
    assert len(large_day_row_counts) == 8 and max(large_day_row_counts) < 600
    assert (small_day_row_counts, hot_key_row_counts) == ([100], [1_500])


def test_daily_table_matches_demographic_rollup(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "MIN_TASK_ROWS", 2)
    daily_table = DailyAdsTable(
        Output(spark, str(tmp_path)), CodeLookup.read(spark, data.path)
    )
    date_range = date(2025, 1, 1), date(2025, 3, 31)
    daily_table.load(read_table(spark, data.path, "ad_insights"), *date_range, run_no=1)
    rollup_df = ad_demographic_rollup(spark, data.path)
    expected = collect_rows(
        rollup_df.filter(rollup_df["date_start"].between(*date_range))
    )
    assert_rows_equal(daily_table.publish().drop("run_no"), expected)
