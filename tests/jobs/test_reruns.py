"""Tests for rerunning jobs on existing output after new data, an interruption or a failure."""

from datetime import UTC, date, datetime
from unittest import mock

import pytest

from sluicebox.operators import wide
from sluicebox.plans.ads import search
from sluicebox.plans.ads.daily import ad_daily_load, ad_incremental_restart
from sluicebox.plans.deals.versions import deal_snapshot_upsert
from sluicebox.plans.endpoints import source_run
from sluicebox.plans.endpoints.history import history_append
from sluicebox.plans.endpoints.tenants import tenant_endpoint_load, read_tenant_table
from sluicebox.sinks import incremental
from sluicebox.sinks.output import Output
from tests.support.awkward import TableGenerator
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.data import read_csv_table, append_rows, page, report
from tests.support.executions import count_plan_nodes, executed_plans
from tests.support.faults import SimulatedCrash, crash_after_call


@pytest.mark.parametrize(
    ("job", "owner", "step", "calls"),
    [
        (ad_incremental_restart, incremental, "replace_partitions", 1),
        (ad_incremental_restart, incremental, "replace_partitions", 2),
        (deal_snapshot_upsert, incremental.BatchTable, "append", 3),
        (deal_snapshot_upsert, incremental.BatchTable, "append", 4),
        (history_append, incremental.BatchTable, "append", 2),
    ],
)
def test_rerun_recovers_from_crash(spark, tmp_path, job, owner, step, calls):
    for table, rows in TableGenerator(3).tables().items():
        append_rows(tmp_path, table, rows)
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    with crash_after_call(owner, step, calls), pytest.raises(SimulatedCrash):
        job(spark, input_dir, output_dir)
    uninterrupted_rows = collect_rows(job(spark, input_dir))
    for _ in range(2):
        assert_rows_equal(job(spark, input_dir, output_dir), uninterrupted_rows)


def test_late_arriving_pages_are_appended_to_existing_month(spark, tmp_path):
    for page_id, month, record in [
        (1, 1, {"id": "a"}),
        (2, 2, {}),
        (3, 1, {"qrCodeId": 7}),
    ]:
        fetch_metadata = {"fetched_at": datetime(2025, month, 15, tzinfo=UTC)}
        append_rows(
            tmp_path,
            "api_pages",
            [page(page_id, "payments", {"data": [record]}) | fetch_metadata],
        )
        history_df = history_append(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        history_df.selectExpr(
            "page_id", "month(run_month)", "payment_id", "qr_code_id"
        ),
        [(1, 1, "a", None), (2, 2, None, None), (3, 1, None, "7")],
    )


def test_deals_without_id_are_quarantined_exactly_once(spark, tmp_path):
    append_rows(
        tmp_path, "deals", [{"row_seq": n, "deal_id": n % 2 or None} for n in range(40)]
    )
    with crash_after_call(incremental.BatchTable, "append", 3), pytest.raises(
        SimulatedCrash
    ):
        deal_snapshot_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    append_rows(tmp_path, "deals", [{"row_seq": 40}, {"row_seq": 41, "deal_id": 1}])
    snapshot_df = deal_snapshot_upsert(spark, str(tmp_path), str(tmp_path / "out"))

    assert_rows_equal(snapshot_df.select("deal_id", "row_seq"), [(1, 41)])
    quarantined_df = incremental.BatchTable(
        spark, str(tmp_path / "out" / "deals_without_id")
    ).read()
    assert_rows_equal(quarantined_df.select("row_seq"), [(n,) for n in range(0, 41, 2)])


def test_daily_load_adds_late_days_and_new_accounts_but_skips_loaded_days(
    spark, tmp_path
):
    def make_insight_row(account_id, day):
        dimensions = {
            "account_id": account_id,
            "ad_id": 1,
            "age": "18-24",
            "gender": "f",
        }
        return {**dimensions, "date_start": date(2025, 1, day)}

    append_rows(tmp_path, "crm_lookups", [])
    runs = [
        ([(1, 1), (1, 3), (3, 1)], 3),
        ([(1, 1), (1, 2), (1, 3), (2, 1)], 4),
        ([], 4),
    ]
    for account_days, run_day in runs:
        append_rows(
            tmp_path,
            "ad_insights",
            [make_insight_row(*account_day) for account_day in account_days],
        )
        paths = (str(tmp_path), str(tmp_path / "out"))
        run_date = date(2025, 1, run_day)
        totals_df = ad_daily_load(spark, *paths, today=run_date, accounts="1, act_2")
    assert_rows_equal(
        totals_df.selectExpr("account_id", "day(date_start)", "run_no", "source_rows"),
        [(1, 1, 1, 1), (1, 2, 2, 1), (1, 3, 2, 2), (2, 1, 2, 1)],
    )


def test_exported_partition_is_not_rescanned_or_rewritten(
    spark, tmp_path, settings, capsys
):
    def make_campaign_row(row_seq, day):
        return {
            "row_seq": row_seq,
            "report": "campaign",
            "channel_type": "VIDEO",
            "report_date": date(2025, 1, day),
        }

    for rows in (
        [make_campaign_row(1, 1)],
        [make_campaign_row(2, 1), make_campaign_row(3, 2)],
    ):
        append_rows(tmp_path, "search_ad_rows", rows)
        with mock.patch.object(
            search, "checkpoint", wraps=search.checkpoint
        ) as checkpoint_spy:
            export_df = search.search_keyword_daily(
                spark, str(tmp_path), str(tmp_path / "out")
            )
    assert_rows_equal(export_df.select("row_seq"), [(1,), (2,), (3,)])
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    checkpoint_spy.call_args.args[0].select("*").explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert scans and all("EqualTo(report_date,2025-01-02)" in scan for scan in scans)
    partition_dirs = sorted(
        (tmp_path / "out" / "search_keywords").glob("report_date=*")
    )
    assert [
        [row["row_seq"] for row in read_csv_table(path)[1]] for path in partition_dirs
    ] == [["1"], ["3"]]


def test_tenant_reload_does_not_affect_other_tenants(spark, tmp_path):
    append_rows(tmp_path, "crm_lookups", [])
    for run_no, tenants in enumerate([(), ("a",)]):
        orders = {"PEDIDOS": [{"id": run_no, f"member{run_no}": "x"}]}
        append_rows(
            tmp_path,
            "api_pages",
            [
                page(2 * run_no + n, "pedidos", orders, name)
                for n, name in enumerate("ab")
            ],
        )
        tenant_endpoint_load(
            spark, str(tmp_path), str(tmp_path / "out"), tenants=tenants
        )
    output_dir = Output(spark, str(tmp_path / "out"))
    reloaded_df, other_df = (
        read_tenant_table(output_dir, "pedidos", name).drop("page_id", "pos")
        for name in "ab"
    )
    assert_rows_equal(reloaded_df, [("a", "0", "x", None), ("a", "1", None, "x")])
    assert_rows_equal(other_df, [("b", "0", "x")])


def test_empty_reload_clears_tenant_data_unless_load_failed(spark, tmp_path):
    loads = {
        "first": [{"PEDIDOS": [{"id": 1}]}] * 2,
        "second": [{"PEDIDOS": []}, {"error": 1}],
    }
    for name, bodies in loads.items():
        append_rows(tmp_path / name, "crm_lookups", [])
        pages = [page(n, "pedidos", body, "ab"[n]) for n, body in enumerate(bodies)]
        append_rows(tmp_path / name, "api_pages", pages)
        summary_df = tenant_endpoint_load(
            spark, str(tmp_path / name), str(tmp_path), ["pedidos"]
        )
    expected = [("a", 0, "Sucesso"), ("b", 1, "Falha")]
    assert_rows_equal(summary_df.select("tenant", "records", "status"), expected)


def test_source_run_casts_and_repairs_values_and_isolates_endpoint_failures(
    spark, tmp_path
):
    valid_record = {
        "id": 1.0,
        "rate": "0.12345678",
        "due": "5/06/2024",
        "at": "2024-01-02 03:04:05 -0300",
        "note": "NULL",
    }
    invalid_date_record = {**valid_record, "at": "31/02/2024 10:00:00"}
    pages = [
        page(1, "payments", {"data": [valid_record] + [invalid_date_record] * 10}),
        page(2, "subscriptions", {"data": [valid_record] + [invalid_date_record] * 11}),
        page(3, "subscription_payments", {"error": "expired"}),
        page(4, "transactions", {"data": [{"unlucky": 1}]}),
    ]
    append_rows(tmp_path, "api_pages", pages)
    infer_schema = source_run.infer_schema

    def infer_schema_with_failure(df, columns):
        return infer_schema(
            df, [*columns, "no_such_column"] if "unlucky" in columns else columns
        )

    with mock.patch.object(source_run, "infer_schema", infer_schema_with_failure):
        summary_df = source_run.source_to_gold_run(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows_equal(
        summary_df.select("endpoint", "status", "gold_rows", "rejected"),
        [
            ("payments", "Sucesso", 1, 10),
            ("subscriptions", "Sucesso", 0, 11),
            ("subscription_payments", "Falha", 0, 0),
            ("transactions", "Falha", 0, 0),
            ("clientes", "Sucesso", 0, 0),
        ],
    )
    gold_df = spark.table("crm_payments_gold").selectExpr(
        "id", "rate", "due", "unix_seconds(at)", "note"
    )
    assert collect_rows(gold_df) == [(1, 0.123457, date(2024, 6, 5), 1704164645, None)]
    assert report(tmp_path / "out", "crm") == {
        "success": False,
        "failed_endpoints": ["subscription_payments", "transactions"],
    }


def test_source_run_counts_pages_without_extra_scan(spark, tmp_path):
    duplicate_pages = [
        page(1, "payments", {"data": [{"id": 1}, None, {"id": None}]})
    ] * 2
    other_pages = [
        page(2, "payments", {"data": []}),
        page(3, "payments", None) | {"body": None},
    ]
    append_rows(
        tmp_path,
        "api_pages",
        [*duplicate_pages, *other_pages, page(4, "payments", {}, http_status=500)],
    )
    with executed_plans(spark) as plans:
        summary_df = source_run.source_to_gold_run(
            spark, str(tmp_path), endpoints=["payments"]
        )
    assert_rows_equal(
        summary_df, [("payments", 5, 2, 4, "Sucesso", "crm_payments_gold", 4, 1, 0)]
    )
    assert count_plan_nodes(plans, "InMemoryTableScan") == 2


@pytest.mark.parametrize("lineage", [(), ("tenant",)])
def test_source_run_counts_empty_and_unwritable_endpoints(
    spark, tmp_path, monkeypatch, lineage
):
    monkeypatch.setattr(wide, "WIDEST_TABLE", 2)
    pages = [
        page(1, "payments", {"data": [{}, {"id": None}]}),
        page(2, "subscriptions", {"data": [7]}),
        page(3, "subscription_payments", {"data": None}),
        page(4, "transactions", {"data": [{"a": 1, "b": 2, "c": 3}]}),
    ]
    append_rows(tmp_path, "api_pages", pages)
    output_dir = tmp_path / "out"
    summary_df = source_run.source_to_gold_run(
        spark, str(tmp_path), str(output_dir), lineage=lineage
    )
    assert_rows_equal(
        summary_df.select(
            "endpoint", "pages", "bad_pages", "records", "status", "gold_rows"
        ),
        [
            ("payments", 1, 0, 2, "Sucesso", 2),
            ("subscriptions", 1, 0, 0, "Sucesso", 0),
            ("subscription_payments", 1, 1, 0, "Falha", 0),
            ("transactions", 1, 0, 1, "Falha", 0),
            ("clientes", 0, 0, 0, "Sucesso", 0),
        ],
    )
    assert not (output_dir / "subscriptions").exists()
