"""End-to-end tests that ingest source files into the landed tables and run jobs on them."""

import json

from sluicebox import cli
from sluicebox.landing import land_pages
from sluicebox.plans.endpoints.audits import page_completeness_audit
from sluicebox.plans.endpoints.billing import dependent_endpoint_load
from sluicebox.plans.files.landed import csv_validation_report
from sluicebox.sources.tables import read_table
from tests.support.compare import assert_rows_equal


def save(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def test_lands_saved_responses_in_page_order(spark, tmp_path):
    def make_body(record_id, total_count):
        return json.dumps(
            {"totalCount": total_count, "limit": 1, "data": [{"id": record_id}]}
        )

    responses = {
        "subscriptions/page_10.json": make_body("sub_8", 10),
        "subscriptions/page_9.json": make_body("sub_7", 10),
        "subscription_payments/sub_7_page_1.json": make_body("pay_1", 1),
    }
    source_dir = save(tmp_path / "saved", responses)
    data_dir = str(tmp_path / "landed")
    for tenant in ("a", "b"):
        counts_df = land_pages(spark, data_dir, source_dir, tenant)
        assert_rows_equal(
            counts_df, [("subscription_payments", 1), ("subscriptions", 2)]
        )

    pages_df = read_table(spark, data_dir, "api_pages").filter("tenant = 'b'")
    expected = [(4, "sub_7", 1), (5, None, 9), (6, None, 10)]
    assert_rows_equal(pages_df.select("page_id", "parent_id", "page_no"), expected)
    payments_df = dependent_endpoint_load(spark, data_dir).select(
        "tenant", "parent_id", "payment_id"
    )
    assert_rows_equal(payments_df, [("a", "sub_7", "pay_1"), ("b", "sub_7", "pay_1")])
    missing_pages_df = page_completeness_audit(spark, data_dir).select("missing_pages")
    assert_rows_equal(missing_pages_df, [([],), (list(range(1, 9)),)] * 2)


def test_lands_files_via_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    source_dir = save(
        tmp_path / "saved", {"produtos/1.csv": "a|b\n1|2\n3\n", "a b+c/2.csv": ""}
    )
    cli.main(
        [
            "land_files",
            "--data-dir",
            str(tmp_path / "landed"),
            "--source-dir",
            source_dir,
        ]
    )
    report_df = csv_validation_report(spark, str(tmp_path / "landed"))
    expected = [
        (1, "produtos", 2, 3, 1, 0, [3], False),
        (2, "a b+c", 0, 0, 0, 0, [], False),
    ]
    assert_rows_equal(report_df, expected)
