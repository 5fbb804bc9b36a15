"""Test that output tables keep every source column, field and row, not just what a job returns."""

import json
from datetime import UTC, datetime

import pytest

from sluicebox.functions.json_text import make_json_parser
from sluicebox.operators import wide
from sluicebox.plans.contacts.fields import contact_field_pivot
from sluicebox.plans.deals.exports import deal_flat_export
from sluicebox.plans.endpoints.audits import run_audit_summary
from sluicebox.plans.endpoints.billing import dependent_endpoint_load
from sluicebox.plans.endpoints.configured import (
    CRM_TABLES,
    LINEAGE_TYPES,
    configured_source_load,
)
from sluicebox.plans.endpoints.erp import relational_table_extract
from sluicebox.plans.endpoints.loads import (
    chunked_batch_load,
    endpoint_flatten_load,
    keyed_envelope_load,
)
from sluicebox.plans.endpoints.opportunities import opportunity_export
from sluicebox.plans.endpoints.realty import service_activity_export
from sluicebox.plans.endpoints.source_run import source_to_gold_run
from sluicebox.plans.endpoints.transactions import transaction_archive_load
from sluicebox.plans.endpoints.workspace import team_member_export
from sluicebox.plans.files.dumps import publish_dump_files
from sluicebox.plans.files.landed import database_dump_to_csv, quoted_csv_cleanup
from sluicebox.plans.properties.merge import deal_stage_enrichment
from sluicebox.sinks.incremental import JOB_ERRORS
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.data import (
    read_csv_table,
    append_rows,
    page,
    read_parquet_rows,
    report,
)

RECORD_WITH_EXTRA_FIELD = {"id": "s1", "newMember": {"deep": [1.50]}}
PAGES = [
    page(1, "subscriptions", {"data": [RECORD_WITH_EXTRA_FIELD]}),
    page(
        2, "subscription_payments", {"data": [RECORD_WITH_EXTRA_FIELD]}, parent_id="s1"
    ),
    page(3, "oportunidades", [{"id": 1, "new_member": {"deep": 1.5}}]),
    page(
        4,
        "teams",
        {"teams": [{"archived": False, "members": [7, RECORD_WITH_EXTRA_FIELD]}]},
    ),
    page(5, "imoveis", {"total": 1, "12": RECORD_WITH_EXTRA_FIELD}),
    page(
        6,
        "atendimentos",
        {"lista": [{"atividades": [None, [RECORD_WITH_EXTRA_FIELD]]}]},
    ),
]


@pytest.mark.parametrize(
    ("job", "members"),
    [
        (
            dependent_endpoint_load,
            dict.fromkeys(
                ["subscriptions", "subscription_payments"], ["new_member_deep_1"]
            ),
        ),
        (opportunity_export, {"opportunities": ["new_member_deep"]}),
        (
            team_member_export,
            {"team_members": ["team_archived", "member_new_member_deep_1"]},
        ),
        (keyed_envelope_load, {"imoveis": ["new_member_deep_1"]}),
        (service_activity_export, {"activities": ["new_member_deep_1"]}),
        (
            deal_stage_enrichment,
            {"deals": ["tenant", "amount"], "stages": ["funnel_name"]},
        ),
    ],
)
def test_undeclared_fields_are_persisted(spark, tmp_path, job, members):
    append_rows(tmp_path, "api_pages", PAGES)
    fragment = {
        "row_seq": 1,
        "object_id": 1,
        "tenant": "acme",
        "props": [("amount", "5")],
    }
    append_rows(tmp_path, "deal_fragments", [fragment])
    stage = {"kind": "stage", "code": "s", "parent_code": "f"}
    append_rows(
        tmp_path,
        "crm_lookups",
        [stage, {"kind": "funnel", "code": "f", "label": "Sales"}],
    )
    job(spark, str(tmp_path), str(tmp_path / "out"))
    for table, columns in members.items():
        (row,) = read_parquet_rows(tmp_path / "out" / table)
        assert all(
            row[column] in ("1.5", "false", "acme", "5", "Sales") for column in columns
        )


def test_writes_one_full_table_per_distinct_header_in_folder(spark, tmp_path):
    contents = [
        ("dump", "a\tb\tc\td\te\n1\tNULL\t3\t4\t5,5\t6\n"),
        ("dump", "sku\nx\n"),
        ("dump", "codigo\tpreco\n"),
        ("chamados", 'id,assunto,descricao,dono\n1,a,b,"Ana\nLima"\n'),
    ]
    files = [
        {"file_id": n, "folder": name, "content": x}
        for n, (name, x) in enumerate(contents)
    ]
    append_rows(tmp_path, "landed_files", files)
    dump_df = database_dump_to_csv(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        dump_df, [(0, 2, "1", None, "3", "4"), (1, 2, "x", None, None, None)]
    )
    assert_rows_equal(
        quoted_csv_cleanup(spark, str(tmp_path), str(tmp_path)), [(3, 2, "1", "a", "b")]
    )

    table_names = [
        *report(tmp_path, "dump")["tables"],
        *report(tmp_path, "chamados")["tables"],
    ]
    tables = (read_csv_table(tmp_path / name, ",") for name in table_names)
    assert {
        " ".join(header[:-2]): [[*row.values()][:-2] for row in rows]
        for header, rows in tables
    } == {
        "a b c d e surplus_1": [["1", "", "3", "4", "5,5", "6"]],
        "sku": [["x"]],
        "codigo preco": [],
        "id assunto descricao dono": [["1", "a", "b", "Ana Lima"]],
    }


def test_publishes_full_dump_files_and_isolates_failures(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    edge_cases = [
        " padded ",
        "null",
        '"quoted", \\',
        "carriage\rreturn",
        "#",
        "ação\x01",
    ]
    lines = [f"{row_id}\t{text}" for row_id, text in enumerate(edge_cases)]
    # The synthetic 'broken' table has a row with more fields than its header.
    dumps = {
        "notes": ["", "id\ta.b", *lines, " ", "9", "NULL\t"],
        "broken": ["a", "1\t2"],
    }
    (tmp_path / "dump").mkdir()
    for name, content in (dumps | {"arquivo": ["codigo\tpreco"]}).items():
        (tmp_path / "dump" / f"{name}.tsv").write_bytes("\n".join(content).encode())

    summary = publish_dump_files(spark, str(tmp_path / "dump"), str(tmp_path / "out"))
    expected_notes = [*(line.split("\t") for line in lines), ("9", None), (None, None)]
    assert_rows_equal(spark.table("erp_notes_gold"), expected_notes)
    empty_stats = [("arquivo", "codigo", 1, 0, 0, 0), ("arquivo", "preco", 2, 0, 0, 0)]
    assert_rows_equal(
        summary,
        [*empty_stats, ("notes", "id", 1, 8, 7, 7), ("notes", "a.b", 2, 8, 6, 44)],
    )
    assert read_csv_table(tmp_path / "out" / "erp_arquivo_raw", ",") == (
        ["codigo", "preco"],
        [],
    )
    run_report = report(tmp_path / "out", "erp")
    assert not run_report["success"] and run_report["tables"]["broken"] == {
        "status": "Falha"
    }
    assert run_report["tables"]["notes"] == {"status": "Sucesso", "rows": 8}


def test_blank_id_is_replaced_in_join_keys_but_returned_unchanged(spark, tmp_path):
    order = {"id": 1, "ITENS": [{"id": "", "lotes": [{"id": "x"}]}]}
    append_rows(tmp_path, "api_pages", [page(1, "pedidos", {"PEDIDOS": [order]})])
    result = relational_table_extract(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        result.select("row_id", "parent_row_id"), [("1", None), ("", "1"), ("x", "")]
    )
    (item,) = read_csv_table(tmp_path / "out" / "pedidos_itens")[1]
    (lot,) = read_csv_table(tmp_path / "out" / "pedidos_itens_lotes")[1]
    assert lot["pedidos_itens_id"] == item["id"] != ""


def test_pivot_with_custom_naming_keeps_contact_without_fields(spark, tmp_path):
    with_fields = {
        "row_seq": 1,
        "contact_id": 1,
        "custom_fields": [("Ação - Nº 2", "x")],
    }
    append_rows(
        tmp_path,
        "contacts",
        [with_fields, {"row_seq": 2, "contact_id": 2}, {"row_seq": 3}],
    )
    contact_field_pivot(
        spark, str(tmp_path), str(tmp_path / "out"), naming="compact_name"
    )
    rows = plain.sort_by_column(
        read_parquet_rows(tmp_path / "out" / "contact_fields"), "contact_id"
    )
    assert rows == [
        {"contact_id": 1, "acao__n_2": "x"},
        {"contact_id": 2, "acao__n_2": None},
    ]


def test_supports_zero_filled_ids_and_day_first_dates(spark, tmp_path):
    deals = [
        {"row_seq": 1, "deal_id": 1, "contact_id": 7, "amount": 2.0},
        {"deal_id": 2},
    ]
    append_rows(tmp_path, "deals", deals)
    flat_df = deal_flat_export(spark, str(tmp_path), zero_filled="_id$")
    assert_rows_equal(flat_df.select("contact_id", "amount"), [(7, 2), (0, None)])
    append_rows(
        tmp_path, "api_pages", [page(1, "transactions", {"data": [{"paid_at": 86401}]})]
    )
    archive_df = transaction_archive_load(spark, str(tmp_path), layout="day_first")
    assert_rows_equal(archive_df.select("paid_at_readable"), [("02/01/1970",)])


def test_new_endpoint_loads_and_gold_rows_join_to_parents(spark, tmp_path):
    subscriptions = {"data": [{"id": "s1", "tenant": "its own"}]}
    invoices = {"result": {"items": [{"id": 5}]}}
    pages = [
        page(n, "subscriptions", subscriptions, tenant) for n, tenant in enumerate("ab")
    ]
    append_rows(
        tmp_path,
        "api_pages",
        [*pages, page(3, "invoices", invoices, "b", parent_id="s1")],
    )
    options = {
        "record_paths": {"invoices": "result.items"},
        "lineage": ["tenant", "parent_id"],
    }
    source_to_gold_run(
        spark, str(tmp_path), None, "shop", ["subscriptions", "invoices"], **options
    )
    join_query = """SELECT s.tenant, s.id, i.id FROM shop_invoices_gold i
        JOIN shop_subscriptions_gold s ON s.tenant = i.tenant AND s.id = i.parent_id"""
    assert_rows_equal(spark.sql(join_query).collect(), [("b", "s1", 5)])

    for job in (endpoint_flatten_load, chunked_batch_load):
        job(spark, str(tmp_path), str(tmp_path / "out"), "invoices", **options)
        _, rows = read_csv_table(tmp_path / "out" / "invoices")
        assert rows == [{"tenant": "b", "parent_id": "s1", "id": "5"}]


def test_configured_source_load(spark, data):
    rows = []
    for table, source in CRM_TABLES.items():
        for api_page in plain.get_endpoint_pages(data, source["endpoint"]):
            body = plain.parse_json(
                api_page["body"] if api_page["http_status"] == 200 else None
            )
            payload = plain.get(body, *filter(None, source.get("path", "").split(".")))
            for pos, record in plain.listed(
                [payload or None] if "form" in source else payload
            ):
                values = {
                    name: plain.text(x)
                    for name, x in plain.iter_leaves(record, plain.snake)
                }
                field_names = values.keys() - LINEAGE_TYPES.keys()
                non_blank = {
                    name: values[name]
                    for name in field_names
                    if plain.trim(values[name])
                }
                lineage = api_page | {"pos": pos}
                rows.append(
                    (
                        table,
                        *map(lineage.get, LINEAGE_TYPES),
                        non_blank.get("id"),
                        len(non_blank),
                    )
                )
    parents = {
        (row[0], row[3], row[6]): row[1:3]
        for row in sorted(rows, reverse=True)
        if row[6]
    }
    parent_keys = [(CRM_TABLES[row[0]].get("parent"), *row[3:5]) for row in rows]
    expected = [
        row + parents.get(key, (None, None)) for row, key in zip(rows, parent_keys)
    ]
    assert_rows_equal(configured_source_load(spark, data.path), expected)


def test_configured_source_reports_bad_pages_orphans_and_failures(
    spark, tmp_path, monkeypatch
):
    fetched_at = datetime(2025, 3, 9, 7, 0, 0, 123456, UTC)
    pages = [
        page(1, "plans", [{"id": 1.0, "tenant": "its own"}], fetched_at=fetched_at),
        page(2, "plans", {"error": "expired"}),
        page(3, "bills", {"a": {"b": [{}]}}, parent_id="1.0"),
        page(4, "bills", {"a": {"b": [{}]}}, parent_id="1"),
        page(5, "wide", [{"a": 1, "b": 2}]),
    ]
    append_rows(tmp_path, "api_pages", pages)
    bills = {"endpoint": "bills", "path": "a.b", "parent": "plans"}
    tables = {
        "plans": {"endpoint": "plans"},
        "bills": bills,
        "wide": {"endpoint": "wide"},
    }
    monkeypatch.setattr(wide, "WIDEST_TABLE", len(LINEAGE_TYPES) + 1)
    result = configured_source_load(spark, str(tmp_path), str(tmp_path), "new", tables)
    assert_rows_equal(result.select("tenant").distinct(), [("acme",)])
    assert_rows_equal(
        result.select("page_id", "fetched_at", "record_id", "parent_page_id"),
        [(1, fetched_at, "1.0", None), (3, None, None, 1), (4, None, None, None)],
    )
    assert report(tmp_path, "plans") == {"pages_without_records": 1}
    assert report(tmp_path, "bills_links") == {"children_without_parent": 1}
    assert report(tmp_path, "new") == {"success": False, "failed_tables": ["wide"]}


@pytest.mark.parametrize(
    "value", ["[" * 1100 + "]" * 1100, "9" * 1200], ids=["deep", "long"]
)
def test_valid_json_exceeding_spark_parser_limits_raises(spark, tmp_path, value):
    body = json.dumps({"data": [{"extreme": None}]}).replace("null", value)
    append_rows(tmp_path, "api_pages", [page(1, "payments", None) | {"body": body}])
    append_rows(tmp_path, "crm_lookups", [])
    with pytest.raises(JOB_ERRORS, match="exceeds what Spark parses"):
        run_audit_summary(spark, str(tmp_path)).collect()


def test_flattening_parser_has_no_depth_limit():
    parse = make_json_parser()
    prefix = '{"a":[' * 15_000
    assert parse(prefix + "1.50" + "]}" * 15_000).keys() == {"a"}
    assert parse(prefix) is None
