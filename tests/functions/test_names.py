"""Tests for column and table name normalization."""

import pytest

from sluicebox.functions import names
from tests.support.compare import assert_column_function


@pytest.mark.parametrize(
    ("rule", "label", "name"),
    [
        (names.camel_name, "dueDateLimitDays", "due_date_limit_days"),
        (names.camel_name, "CentroDeCusto", "centrodecusto"),
        (names.camel_name, "'nomeCurto'", "nome_curto"),
        (names.camel_name, "  Observação@Nº-2  ", "observacao_no_2"),
        (names.camel_name, "__interno__", "interno"),
        (names.snake_key, "'nomeCurto'", "nomecurto"),
        (names.pascal_name, "CPFTitular", "cpf_titular"),
        (names.digit_name, "cep2Entrega é", "cep2_entrega"),
        (names.squeezed_name, " E-mail  2", "_email_2"),
        (names.compact_name, " Ação - Nº 2 ", "acao__n_2"),
        (names.slug, "Marca™", "marca"),
        (names.plain_name, "Marca™", "marcatm"),
    ],
)
def test_naming_rules(rule, label, name):
    assert rule(label) == name


def test_applies_naming_rule_to_column_values(spark):
    assert_column_function(
        spark,
        lambda column: names.rename(column, names.slug),
        {"Ação": "acao", "?": "", None: None},
    )


def test_deduplicates_names_case_insensitively():
    result = names.deduplicate_names(["a", "A", "", "id", "a"], reserved=["ID"])
    assert result[0] == "a"
    assert len({"", "id", *map(str.lower, result)}) == 7


def test_existing_column_names_are_stable_across_runs():
    first_run = names.deduplicate_names(["status"])
    second_run = names.deduplicate_names(["Status", "status"], established=first_run)
    assert second_run == [names.add_hash_suffix("Status"), "status"]
    assert names.deduplicate_names(["Status"], established=second_run) == second_run[:1]


def test_table_identifiers_are_unique_and_path_safe():
    raw_names = ["orders", "Orders", "..", "a/../b", "", "_hidden", "x" * 300]
    identifiers = list(map(names.table_identifier, raw_names))
    assert identifiers[0] == "orders" and len(set(identifiers)) == len(raw_names)
    assert all(name == names.table_identifier(name) for name in identifiers)
