"""Tests for exports of declared JSON fields, compared with plain-Python reference results."""

import json
import re
from datetime import datetime, timedelta

from sluicebox.plans.endpoints import (
    billing,
    cards,
    erp,
    leads,
    opportunities,
    realty,
    transactions,
    workspace,
)
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.data import read_csv_table, append_rows, read_parquet_rows, report
from tests.support.plain import (
    JsonNumber,
    get,
    listed,
    match,
    number,
    records,
    text,
    trim,
)


def place(page, pos):
    return page["page_id"], pos, page["tenant"]


def first_record_per_key(data, endpoint):
    """Return the first (page, position, record) for each (tenant, id) key."""
    reversed_records = reversed(records(data, endpoint))
    return {
        (page["tenant"], text(record, "id")): (page, pos, record)
        for page, pos, record in reversed_records
    }


def tidy(value):
    return value and re.sub(f"[\x00-\x1f\x7f{plain.WHITESPACE}]+", " ", value).strip(
        " "
    )


def test_dependent_endpoint_load(spark, data, tmp_path):
    parents = {
        key: entry[2]
        for key, entry in first_record_per_key(data, "subscriptions").items()
        if key[1]
    }
    expected = [
        (
            *place(page, pos),
            page["parent_id"],
            text(child, "id"),
            text(child, "status"),
            text(child, "dueDate"),
            number(child, "value"),
            text(parent, "customer"),
            text(parent, "cycle"),
        )
        for page, pos, child in records(data, "subscription_payments")
        if (parent := parents.get((page["tenant"], page["parent_id"])))
    ]
    assert_rows_equal(
        billing.dependent_endpoint_load(spark, data.path, str(tmp_path)), expected
    )
    assert len(read_parquet_rows(tmp_path / "subscriptions")) == len(parents)


def test_billing_transaction_export(spark, data, tmp_path):
    deduplicated = list(first_record_per_key(data, "transactions").values())

    def format_timestamp(record, field):
        values = [
            value
            for _, _, other in deduplicated
            if (value := text(other, field)) is not None
        ]
        dates = [
            value
            for value in values
            if match(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?", value)
        ]
        value = text(record, field)
        if len(dates) > len(values) / 2 or not match(r"\d{0,10}|\d{13}", value):
            return value
        if value in ("", "0"):
            return None
        return str(
            datetime(1970, 1, 1)
            + timedelta(seconds=int(value) // (1000 if len(value) == 13 else 1))
        )

    expected = [
        (
            *place(page, pos),
            text(record, "id"),
            text(record, "Status"),
            *(text(record, "items", index, "name") for index in range(3)),
            *(
                format_timestamp(record, field)
                for field in ("created_at", "confirmed_at", "expires_at")
            ),
        )
        for page, pos, record in deduplicated
    ]
    assert_rows_equal(
        transactions.billing_transaction_export(spark, data.path, str(tmp_path)),
        expected,
    )
    header, rows = read_csv_table(tmp_path / "transactions")
    assert len(rows) == len(deduplicated) and (
        "items_offer_1_code" in header or not deduplicated
    )
    duplicate_count = len(records(data, "transactions")) - len(deduplicated)
    assert report(tmp_path, "transactions")["removed_repeats"] == duplicate_count


def test_transaction_archive_preserves_all_records_and_raw_timestamps(spark, data):
    archive_rows = transactions.transaction_archive_load(spark, data.path).collect()
    expected = [
        (
            *place(page, pos),
            text(record, "created_at"),
            text(record, "items", 0, "name"),
        )
        for page, pos, record in records(data, "transactions")
    ]
    assert_rows_equal(
        [(*row[:3], row.created_at, row.items_0_name) for row in archive_rows], expected
    )


def test_transaction_archive_casts_ids_and_formats_unix_timestamps(spark, tmp_path):
    typical = {
        "buyerId": 7.0,
        "offerId": "x",
        "paidAt": 1728000000000,
        "dueDate": "2024-01-02",
    }
    outlier = {"buyerId": "n/a", "offerId": 1, "paidAt": 0, "dueDate": 86_400}
    page = {"page_id": 1, "tenant": "t", "endpoint": "transactions", "http_status": 200}
    append_rows(
        tmp_path,
        "api_pages",
        [{**page, "body": json.dumps({"data": [typical] * 4 + [outlier]})}],
    )
    archive_df = transactions.transaction_archive_load(spark, str(tmp_path))

    columns = ["buyer_id", "offer_id", "paid_at", "due_date", "paid_at_readable"]
    assert archive_df.columns[3:] == columns
    typed_row = (7, "x", "1728000000000", "2024-01-02", "2024-10-04 00:00:00")
    assert_rows_equal(
        archive_df.select(*columns), [typed_row] * 4 + [(None, "1", "0", "86400", None)]
    )


def test_sale_user_export(spark, data, tmp_path):
    def get_document_value(user, document_type):
        values = [
            text(entry, "value")
            for _, entry in listed(user, "documents")
            if entry.get("type") == document_type
        ]
        if len(values) < 2:
            return get(values, 0)
        return json.dumps(values, separators=(",", ":"), ensure_ascii=False)

    expected = [
        (
            *place(page, pos),
            user_no,
            text(sale, "transaction"),
            text(sale, "product", "name"),
            text(entry, "role"),
            text(entry, "user", "name"),
            text(entry, "user", "email"),
            text(entry, "user", "address", "city"),
            *(
                get_document_value(entry.get("user"), document_type)
                for document_type in ("CPF", "CNPJ", "DOC")
            ),
        )
        for page, pos, sale in records(data, "sale_users")
        for user_no, entry in listed(sale, "users")
    ]
    assert_rows_equal(
        billing.sale_user_export(spark, data.path, str(tmp_path)), expected
    )
    written_cnpjs = [
        row.get("document_cnpj", "")
        for row in read_csv_table(tmp_path / "sale_users")[1]
    ]
    assert sorted(written_cnpjs) == sorted(row[-2] or "" for row in expected)


def test_erp_order_export(spark, data, tmp_path):
    def get_last_installment_value(order, field):
        installments = [
            entry
            for _, entry in listed(order, "cobranca", "parcelas")
            if field in entry
        ]
        return installments[-1][field] if installments else None

    expected = [
        (
            *place(page, pos),
            text(order, "cabecalho", "cliente"),
            text(order, "cabecalho", "emissao"),
            text(order, "ITENS", 0, "produto", "codigo"),
            text(order, "ITENS", 0, "produto", "descricao"),
            number(order, "ITENS", 0, "quantidade"),
            number(order, "cobranca", "parcelas", 0, "valor"),
            text(order, "cobranca", "parcelas", 0, "vencimento"),
            number(get_last_installment_value(order, "valor")),
            text(get_last_installment_value(order, "vencimento")),
        )
        for page, pos, order in records(data, "pedidos")
    ]
    assert_rows_equal(erp.erp_order_export(spark, data.path, str(tmp_path)), expected)
    assert len(read_csv_table(tmp_path / "orders")[1]) == len(expected)


def test_summary_panel_export(spark, data, tmp_path):
    expected = [
        (
            page["page_id"],
            erp.MAIN_PANELS.get(name, name),
            page["tenant"],
            text(body, "dDataInicio"),
            text(body, "dDataFim"),
            page["fetched_at"],
            number(panel, "quantidade"),
            number(panel, "total"),
        )
        for page, _, body in records(data, "resumo")
        for name, panel in body.items()
        if name in erp.OTHER_PANELS
        or (name in erp.MAIN_PANELS and isinstance(panel, dict) and panel)
    ]
    assert_rows_equal(
        erp.summary_panel_export(spark, data.path, str(tmp_path)), expected
    )
    header, _ = read_csv_table(tmp_path / "sales_summary")
    assert header == [
        "data_inicio",
        "data_fim",
        "data_coleta",
        "tipo_resumo",
        *sorted(header[4:]),
    ]


def test_lead_fixed_table_load(spark, data):
    def clean(value):
        value = trim(re.sub(r"[\[\]']", "", value or "")).removesuffix(".0")
        return "0" if not value or "nan" in value else value

    expected = []
    for page, pos, lead in records(data, "leads"):
        names = [text(item, "nome") for _, item in listed(lead, "empreendimento")]
        values = [
            *(
                text(lead, field)
                for field in (
                    "idlead",
                    "nome",
                    "data_cad",
                    "renda_familiar",
                    "profissao",
                )
            ),
            *(
                text(lead, field, "nome")
                for field in ("gestor", "corretor", "situacao")
            ),
            ", ".join(name for name in names if name is not None),
        ]
        expected.append((*place(page, pos), *map(clean, values)))
    assert_rows_equal(leads.lead_fixed_table_load(spark, data.path), expected)


def test_lead_attribute_money_load(spark, data, tmp_path):
    money_name_pattern = "valor|preco|price|value|amount|money|currency|orcamento|budget|gold|venda|receita|revenue"
    expected = []
    for page, pos, lead in records(data, "leads"):
        attributes = lead.get("attributes")
        for name, value in attributes.items() if isinstance(attributes, dict) else ():
            amount = plain.money(value) if isinstance(value, str) else number(value)
            row_values = (
                (True, amount, None)
                if re.search(money_name_pattern, name.lower())
                else (
                    False,
                    None,
                    text(value),
                )
            )
            expected.append((page["page_id"], pos, name, *row_values))
    assert_rows_equal(
        leads.lead_attribute_money_load(spark, data.path, str(tmp_path)), expected
    )
    assert len(read_csv_table(tmp_path / "lead_attributes")[0]) == 2 + len(
        {row[2] for row in expected}
    )


def test_opportunity_export(spark, data):
    def truncate_to_date(value):
        iso_match = match(r"(\d{4})-(\d\d)-(\d\d)T\d\d:\d\d:\d\d.*", value)
        return (
            value[:10]
            if iso_match and plain.try_make_datetime(*iso_match.groups())
            else value
        )

    status_labels = dict(
        zip("12345", ["Em andamento", "Ganha", "Perdida", "Cancelada", "Prorrogada"])
    )
    expected = []
    for page, pos, record in records(data, "oportunidades"):
        status = text(record, "status")
        extras = plain.parse_json(text(record, "extras"))
        expected.append(
            (
                *place(page, pos),
                text(record, "id"),
                status_labels.get(status, f"Status {status}"),
                number(record, "valorTotal"),
                truncate_to_date(text(record, "dataLimite")),
                text(extras, "origem"),
                truncate_to_date(text(extras, "retorno")),
                None if isinstance(extras, dict) else text(record, "extras"),
            )
        )
    assert_rows_equal(opportunities.opportunity_export(spark, data.path), expected)


def test_service_commission_export(spark, data, tmp_path):
    def sum_commissions(items):
        if not isinstance(items, list) or len(listed(items)) < len(items):
            return 0.0
        values = [
            item["valorcomissao"]
            for item in items
            if item.get("valorcomissao") is not None
        ]
        return (
            sum(map(number, values), 0.0)
            if all(isinstance(value, JsonNumber) for value in values)
            else 0.0
        )

    expected = []
    for page, pos, record in records(data, "atendimentos"):
        purpose, status, phase = (
            number(record, name) for name in ("finalidade", "situacao", "fase")
        )
        if purpose in (1, 2) and status in (0, 1, 2, 3) and phase in (1, 2, 3, 4, 5, 6):
            expected.append(
                (
                    *place(page, pos),
                    text(record, "codigo"),
                    int(purpose),
                    int(status),
                    int(phase),
                    text(record, "lead", "nome"),
                    sum_commissions(record.get("imoveisnegocio")),
                )
            )
    assert_rows_equal(
        realty.service_commission_export(spark, data.path, str(tmp_path)), expected
    )
    header, rows = read_csv_table(tmp_path / "services")
    assert len(rows) == len(expected) and (
        {"lead_nome", "imoveisnegocio"} <= {*header} or not rows
    )


def test_service_activity_export(spark, data):
    expected = []
    for page, pos, record in records(data, "atendimentos"):
        activity_groups = [
            item if isinstance(item, list) else [item]
            for _, item in listed(record, "atividades", of=object)
        ]
        activities = [item for group in activity_groups for _, item in listed(group)]
        for activity_no, item in enumerate(activities, 1):
            expected.append(
                (
                    *place(page, pos),
                    activity_no,
                    text(record, "codigo"),
                    text(item, "tipo"),
                    text(item, "data"),
                )
            )
    assert_rows_equal(realty.service_activity_export(spark, data.path), expected)


def test_workspace_hierarchy_load(spark, data, tmp_path):
    levels = [
        first_record_per_key(data, endpoint)
        for endpoint in ("tasks", "lists", "folders", "spaces", "teams")
    ]
    expected = []
    for tenant, node_id in levels[0]:
        row = [tenant]
        for nodes in levels:
            if node_id is None or (tenant, node_id) not in nodes:
                break
            page, _, node = nodes[tenant, node_id]
            row += [node_id, tidy(text(node, "name"))]
            node_id = page["parent_id"]
        else:
            expected.append(row)
    assert_rows_equal(
        workspace.workspace_hierarchy_load(spark, data.path, str(tmp_path)), expected
    )
    header, tasks = read_csv_table(tmp_path / "tasks")
    assert "parent_id" in header and len(tasks) == len(records(data, "tasks"))
    assert all(value == tidy(value) for task in tasks for value in task.values())


def test_team_member_export(spark, data, tmp_path):
    expected, team_user_count = [], 0
    for page, pos, team in records(data, "teams"):
        user_ids = [user_id for _, user_id in listed(team, "user_ids", of=str)]
        team_user_count += len(user_ids)
        for member_no, member in listed(team, "members") or [
            (0, {"username": "Não especificado"})
        ]:
            values = [
                text(team, "id"),
                text(team, "name"),
                *(text(member, field) for field in ("id", "username", "email")),
            ]
            expected.append(
                (*place(page, pos), member_no, *map(tidy, values), ", ".join(user_ids))
            )
    assert_rows_equal(
        workspace.team_member_export(spark, data.path, str(tmp_path)), expected
    )
    assert len(read_parquet_rows(tmp_path / "team_users")) == team_user_count


def test_card_star_tables(spark, data, tmp_path):
    expected = []
    for page, pos, card in records(data, "cards"):
        rows = [("cards", 0, card.get("current_phase"), text(card, "title"), None)]
        rows += [
            (f"card_{name}", *entry, None, None)
            for name in ("assignees", "labels")
            for entry in listed(card, name)
        ]
        for item_no, item in listed(card, "fields"):
            choices = "|".join(
                choice for _, choice in listed(item, "array_value", of=str)
            )
            rows.append(
                ("card_fields", item_no, item, text(item, "native_value"), choices)
            )
        expected += [
            (
                page["page_id"],
                pos,
                table,
                item_no,
                text(card, "id"),
                text(item, "id"),
                text(item, "name"),
                *values,
            )
            for table, item_no, item, *values in rows
        ]
    assert_rows_equal(cards.card_star_tables(spark, data.path, str(tmp_path)), expected)
    for table, columns in cards.CARD_TABLES.items():
        header, rows = read_csv_table(tmp_path / table)
        assert header == ["card_id", *columns]
        assert len(rows) == sum(row[2] == table for row in expected)
