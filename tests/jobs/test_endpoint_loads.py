"""Tests for loading records with unknown schemas, compared with plain-Python reference results."""

import json
from collections import Counter
from decimal import Decimal

from sluicebox.functions.names import table_identifier
from sluicebox.plans.endpoints.erp import relational_table_extract
from sluicebox.plans.endpoints.history import history_append
from sluicebox.plans.endpoints.leads import lead_relational_load
from sluicebox.plans.endpoints.loads import (
    chunked_batch_load,
    endpoint_flatten_load,
    keyed_envelope_load,
)
from sluicebox.plans.endpoints.opportunities import opportunity_wide_load
from sluicebox.plans.endpoints.realty import owner_contract_tables
from sluicebox.plans.endpoints.source_run import BILLING_ENDPOINTS, source_to_gold_run
from sluicebox.plans.endpoints.tenants import tenant_endpoint_load
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.data import (
    read_csv_files,
    read_csv_table,
    append_rows,
    read_parquet_rows,
    report,
)
from tests.support.plain import (
    JsonNumber,
    listed,
    match,
    parse_page_records,
    get_endpoint_pages,
    records,
    text,
    trim,
)


def count_non_empty_by_column(flat_records):
    return Counter(
        name
        for fields in flat_records
        for name, value in fields.items()
        if trim(text(value))
    )


def test_endpoint_flatten_load(spark, data, tmp_path):
    def replace_newlines(value):
        is_string = isinstance(value, str)
        return (
            value.replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
            if is_string
            else value
        )

    flat_records = {
        (page["page_id"], pos): dict(
            plain.iter_leaves(
                {k: replace_newlines(v) for k, v in record.items()}, plain.snake
            )
        )
        for page, pos, record in records(data, "payments")
    }
    non_empty_counts = count_non_empty_by_column(flat_records.values())
    expected = [
        (*record_key, name, *plain.text_and_number(value))
        for record_key, fields in flat_records.items()
        for name, value in fields.items()
        if name in non_empty_counts and text(value)
    ]
    assert_rows_equal(endpoint_flatten_load(spark, data.path, str(tmp_path)), expected)
    if flat_records:
        header, rows = read_csv_table(tmp_path / "payments")
        assert len(header) == len(non_empty_counts)
        assert Counter(row["status"] for row in rows) == Counter(
            text(fields, "status") or "" for fields in flat_records.values()
        )


def test_chunked_batch_load(spark, data, tmp_path):
    def is_whole_number(value):
        is_number = isinstance(value, JsonNumber) or match(
            r"-?\d+(\.\d+)?", text(value)
        )
        return bool(is_number) and Decimal(text(value)) == int(Decimal(text(value)))

    flat_records = [
        dict(plain.iter_leaves(record, plain.snake))
        for _, _, record in records(data, "leads")
    ]
    non_empty_counts = count_non_empty_by_column(flat_records)
    columns = sorted(
        name
        for name in non_empty_counts
        if not match("interacao_.*|tarefa_[1-9]_descricao", name)
    )
    expected = [
        (
            name,
            ordinal,
            len(flat_records),
            non_empty_counts[name],
            all(is_whole_number(fields.get(name)) for fields in flat_records),
        )
        for ordinal, name in enumerate(columns, 1)
    ]
    (tmp_path / "leads_chunks").mkdir()
    (tmp_path / "leads_chunks" / "left_by_a_stopped_run.csv").write_text("idlead\n1\n")
    assert_rows_equal(
        chunked_batch_load(spark, data.path, str(tmp_path), chunk_size=4), expected
    )

    header, rows = read_csv_table(tmp_path / "leads")
    assert len(rows) == len(flat_records) and (header == columns or not flat_records)
    assert max(map(len, read_csv_files(tmp_path / "leads_chunks"))) <= 1 + 4
    bad_page_ids = [
        page["page_id"]
        for page in get_endpoint_pages(data, "leads")
        if parse_page_records(page) is None
    ]
    assert (
        sorted(row["page_id"] for row in read_parquet_rows(tmp_path / "bad_pages"))
        == bad_page_ids
    )


def test_keyed_envelope_load(spark, data):
    expected = [
        (
            page["page_id"],
            key,
            page["tenant"],
            *(text(record, field) for field in ("Categoria", "Cidade", "ValorVenda")),
        )
        for page, key, record in records(data, "imoveis")
    ]
    assert_rows_equal(keyed_envelope_load(spark, data.path), expected)


def test_tenant_endpoint_load(spark, data):
    labels = {
        row["code"]: row["label"]
        for row in data.rows("crm_lookups")
        if row["kind"] == "tenant"
    }
    expected = []
    for tenant in {*labels, *(page["tenant"] for page in data.rows("api_pages"))}:
        name = (
            tenant.replace(",", "_") if labels.get(tenant) is None else labels[tenant]
        )
        for endpoint in ("pedidos", "clientes"):
            parsed_pages = [
                parse_page_records(page)
                for page in get_endpoint_pages(data, endpoint)
                if page["tenant"] == tenant
            ]
            status = (
                "Falha"
                if parsed_pages and parsed_pages.count(None) == len(parsed_pages)
                else "Sucesso"
            )
            expected.append(
                (
                    endpoint,
                    tenant,
                    name,
                    len(parsed_pages),
                    sum(len(page_records or []) for page_records in parsed_pages),
                    status,
                )
            )
    assert_rows_equal(tenant_endpoint_load(spark, data.path), expected)


def test_source_to_gold_run(spark, data, tmp_path):
    summary = {
        row.endpoint: row
        for row in source_to_gold_run(spark, data.path, str(tmp_path)).collect()
    }
    assert list(summary) == list(BILLING_ENDPOINTS)
    for endpoint, row in summary.items():
        parsed_pages = [
            parse_page_records(page) for page in get_endpoint_pages(data, endpoint)
        ]
        rename = plain.pascal if endpoint == "clientes" else plain.snake
        flat_records = [
            dict(plain.iter_leaves(record, rename))
            for _, _, record in records(data, endpoint)
        ]
        assert (row.pages, row.bad_pages, row.records) == (
            len(parsed_pages),
            parsed_pages.count(None),
            len(flat_records),
        )
        assert row.status == (
            "Falha" if parsed_pages and row.bad_pages == row.pages else "Sucesso"
        )
        assert row.gold_table == (f"crm_{endpoint}_gold" if flat_records else None)
        assert row.gold_columns == len(count_non_empty_by_column(flat_records))
        assert row.gold_rows == (0 if row.rejected > 10 else row.records - row.rejected)
        if flat_records:
            schema = json.loads((tmp_path / f"{endpoint}.schema.json").read_text())
            assert spark.table(row.gold_table).columns == [
                field["name"] for field in schema
            ]
    assert report(tmp_path, "crm")["success"] == all(
        row.status == "Sucesso" for row in summary.values()
    )


def test_history_append(spark, data, tmp_path):
    expected = [
        (
            page["page_id"],
            pos,
            page["tenant"],
            page["fetched_at"].date().replace(day=1),
            *(
                text(record, field)
                for field in ("id", "status", "qrCodeId", "postalService")
            ),
        )
        for page, pos, record in records(data, "payments")
    ]
    for _ in range(2):
        assert_rows_equal(history_append(spark, data.path, str(tmp_path)), expected)


def test_relational_table_extract(spark, data, tmp_path):
    expected, parent_tables = [], {}

    def visit(value, page, table, path, parent_id):
        if isinstance(value, list):
            for position, item in enumerate(value, 1):
                visit(item, page, table, f"{path}.{position}", parent_id)
        for key, field_value in value.items() if isinstance(value, dict) else ():
            child_table = f"{table}_{key.lower()}".replace(" ", "_").replace("-", "_")
            for position, child in listed(field_value):
                parent_tables[child_table] = table
                add_row(
                    child,
                    page,
                    child_table,
                    f"{path}.{position}",
                    text(child, "id"),
                    parent_id,
                )
            if not listed(field_value):
                visit(field_value, page, table, path, parent_id)

    def add_row(row, page, table, path, row_id, parent_id):
        expected.append(
            (page["page_id"], page["tenant"], table, path, row_id, parent_id)
        )
        visit(row, page, table, path, row_id)

    for page, pos, record in records(data, "pedidos"):
        has_key = (
            record.get("C5_NUM") not in (None, "")
            and plain.number(record, "C5_NUM") != 0
        )
        add_row(
            record,
            page,
            "pedidos",
            str(pos),
            text(record, "C5_NUM" if has_key else "id"),
            None,
        )
    assert_rows_equal(
        relational_table_extract(spark, data.path, str(tmp_path)), expected
    )

    row_counts = Counter(row[2] for row in expected)
    tables = {
        table: read_csv_table(tmp_path / table_identifier(table))[1]
        for table in row_counts
    }
    assert {table: len(rows) for table, rows in tables.items()} == row_counts
    for table, parent_table in parent_tables.items():
        parent_keys = {(row["tenant"], row["id"]) for row in tables[parent_table]}
        assert {
            (row["tenant"], row[f"{parent_table}_id"]) for row in tables[table]
        } <= parent_keys


def test_owner_contract_tables(spark, data, tmp_path):
    expected, id_counters = [], Counter()

    def add_row(tenant, table, parent_id, node):
        id_counters[tenant, table] += 1
        expected.append(
            (tenant, table, id_counters[tenant, table], parent_id, text(node, "nome"))
        )
        return id_counters[tenant, table]

    for page, _, owner in records(data, "proprietarios"):
        owner_id = add_row(page["tenant"], "proprietarios", None, owner)
        for _, beneficiary in listed(owner, "proprietarios_beneficiarios"):
            beneficiary_id = add_row(
                page["tenant"], "proprietarios_beneficiarios", owner_id, beneficiary
            )
            for _, contract in listed(beneficiary, "contratos"):
                add_row(
                    page["tenant"], "proprietarios_contratos", beneficiary_id, contract
                )
    assert_rows_equal(owner_contract_tables(spark, data.path, str(tmp_path)), expected)

    header, contracts = read_csv_table(tmp_path / "proprietarios_contratos")
    assert len(contracts) == sum(
        row[1] == "proprietarios_contratos" for row in expected
    )
    assert "aluguel" in header or not contracts


def test_lead_relational_load(spark, tmp_path):
    lead = {
        "id": 1,
        "valorTotal": "1.234,50",
        "tarefa": [{"preco": 2.5}, {"preco": "n/d", "nome": "x"}],
    }
    body = json.dumps({"leads": [lead, "junk", {"valorTotal": " ", "nome": "A"}]})
    append_rows(
        tmp_path,
        "api_pages",
        [
            {
                "page_id": 1,
                "tenant": "t",
                "endpoint": "leads",
                "http_status": 200,
                "body": body,
            }
        ],
    )
    assert_rows_equal(
        lead_relational_load(spark, str(tmp_path), str(tmp_path / "out")),
        [
            ("leads", "id", 2, None, False),
            ("leads", "nome", 1, None, False),
            ("leads", "valor_total", 1, 1234.5, True),
            ("leads_tarefa", "id", 2, None, False),
            ("leads_tarefa", "leads_id", 2, None, False),
            ("leads_tarefa", "nome", 1, None, False),
            ("leads_tarefa", "preco", 2, 2.5, True),
        ],
    )
    _, tasks = read_csv_table(tmp_path / "out" / "leads_tarefa")
    assert sorted((task["leads_id"], task["preco"]) for task in tasks) == [
        ("1", "0"),
        ("1", "2.5"),
    ]


def test_lead_relational_load_sums_money_attributes(spark, data):
    totals = Counter()
    for _, _, lead in records(data, "leads"):
        attributes = lead.get("attributes")
        attribute_items = attributes.items() if isinstance(attributes, dict) else ()
        scalar_fields = {
            plain.snake(key): value
            for key, value in attribute_items
            if not isinstance(value, dict | list)
        }
        for name, value in scalar_fields.items():
            amount = (
                plain.money(value) if isinstance(value, str) else plain.number(value)
            )
            totals[name] += amount or 0
    result_df = lead_relational_load(spark, data.path).filter(
        "column_name = 'attributes_price'"
    )
    assert_rows_equal(
        result_df.select("table_name", "total"),
        [("leads", totals["price"])] if totals else [],
    )


def test_opportunity_wide_load(spark, data):
    def truncate_to_date(value):
        iso_match = match(r"(\d{4})-(\d\d)-(\d\d)T\d\d:\d\d:\d\d.*", text(value))
        return (
            text(value)[:10]
            if iso_match and plain.try_make_datetime(*iso_match.groups())
            else text(value)
        )

    rows_by_key = {
        (row.page_id, row.pos): row
        for row in opportunity_wide_load(spark, data.path).collect()
    }
    source_records = records(data, "oportunidades")
    assert len(rows_by_key) == len(source_records)
    for page, pos, record in source_records:
        row, extras = rows_by_key[page["page_id"], pos], plain.parse_json(
            text(record, "extras")
        )
        assert row.extras_retorno == truncate_to_date(plain.get(extras, "retorno"))
        if not isinstance(record.get("dataLimite"), list):
            assert (
                row.data_limite
                == row.datalimite
                == truncate_to_date(record.get("dataLimite"))
            )
