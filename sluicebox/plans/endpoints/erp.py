"""ERP order and sales summary exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.operators import wide
from sluicebox.operators.columns import reorder_columns, columns_except
from sluicebox.operators.documents import ANY, NUMBER, TEXT, OptionalMember, MapOf
from sluicebox.sinks.output import Output
from sluicebox.sources.files import QUOTE_ALL
from sluicebox.sources.pages import read_pages, read_page_records, split_records
from sluicebox.storage import checkpoint, materialize

# Panels that are exported only when non-empty, mapped to their output names.
MAIN_PANELS = {"pedidoVenda": "pedido_venda", "faturamentoResumo": "faturamento_resumo"}
# Panels that are exported whenever their key is present in the response.
OTHER_PANELS = (
    "painelNfeVenda",
    "painelCteVenda",
    "painelCfeSat",
    "painelNfce",
    "painelCupom",
    "faturamentoCupomResumo",
    "propostaVenda",
)

_ORDER_SCHEMA = {
    "cabecalho": {"cliente": TEXT, "emissao": TEXT},
    "ITENS": [{"produto": {"codigo": TEXT, "descricao": TEXT}, "quantidade": NUMBER}],
    "cobranca": {
        "parcelas": [
            {"valor": OptionalMember(NUMBER), "vencimento": OptionalMember(TEXT)}
        ]
    },
}
_PANELS = [*MAIN_PANELS, *OTHER_PANELS]
_SALES_SUMMARY_SCHEMA = {
    "dDataInicio": TEXT,
    "dDataFim": TEXT,
    **dict.fromkeys(_PANELS, OptionalMember(MapOf(ANY))),
}


def relational_table_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str = "pedidos",
    key: str = "C5_NUM",
) -> DataFrame:
    """Normalize nested orders into a parent table and one child table per array of objects.

    Item and instalment counts vary too much to use numbered columns. Each output CSV table
    includes the tenant, a row id and the parent row id. Returns one row per written row, with its
    path within the page and its source ids.
    """
    normalized_df = split_records(read_pages(spark, data_dir, endpoint), endpoint, key)
    columns = ["page_id", "tenant", "table_name", "row_path", "row_id", "parent_row_id"]
    rows_df = materialize(
        normalized_df.select(*columns, "cells").sortWithinPartitions("table_name")
    )
    Output.open(spark, output_dir).csv_per_table(rows_df, keep=["tenant"])
    return rows_df.select(*columns)


def erp_order_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each order as one flat row: its header, first item, and first and last instalment.

    The last amount and last due date each come from the last instalment that contains that field.
    Writes the fully quoted CSV table ``orders``.
    """
    first_item = arrays.first("ITENS")
    first_instalment = arrays.first("cobranca.parcelas")

    def get_last_present_value(field: str) -> Column:
        entries = F.col("cobranca.parcelas")[field]
        return arrays.last_where(entries, lambda entry: entry.isNotNull())["value"]

    records_df = read_page_records(spark, data_dir, "pedidos", _ORDER_SCHEMA).select(
        "*", "record.*"
    )
    orders_df = checkpoint(
        records_df.select(
            "page_id",
            "pos",
            "tenant",
            F.col("cabecalho.cliente").alias("cabecalho_cliente"),
            F.col("cabecalho.emissao").alias("cabecalho_emissao"),
            first_item["produto"]["codigo"].alias("produto_codigo"),
            first_item["produto"]["descricao"].alias("produto_descricao"),
            first_item["quantidade"].alias("quantidade"),
            first_instalment["valor"]["value"].alias("parcela_valor"),
            first_instalment["vencimento"]["value"].alias("parcela_vencimento"),
            get_last_present_value("valor").alias("ultima_valor"),
            get_last_present_value("vencimento").alias("ultima_vencimento"),
        )
    )
    Output.open(spark, output_dir).csv(orders_df, "orders", QUOTE_ALL)
    return orders_df


def summary_panel_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the panels of each sales summary into rows tagged by panel type and period.

    Writes all panel fields to the CSV table ``sales_summary``. Returns each panel's count and
    total.
    """
    panel_map = F.map_from_arrays(
        F.lit(_PANELS), F.array(*(f"record.{name}" for name in _PANELS))
    )
    panel_type = F.col("tipo_resumo")
    panel = F.col("panel")
    is_exported = F.when(
        panel_type.isin(*MAIN_PANELS), F.size("given.value") > 0
    ).otherwise(F.col("given").isNotNull())
    panels_df = checkpoint(
        read_page_records(spark, data_dir, "resumo", _SALES_SUMMARY_SCHEMA)
        .select("*", F.explode(panel_map).alias("tipo_resumo", "given"))
        .filter(is_exported)
        .replace(MAIN_PANELS, subset="tipo_resumo")
        .select(
            "page_id",
            panel_type,
            "tenant",
            F.col("record.dDataInicio").alias("data_inicio"),
            F.col("record.dDataFim").alias("data_fim"),
            F.col("fetched_at").alias("data_coleta"),
            F.col("given.value").alias("panel"),
        )
    )
    fixed_columns = columns_except(panels_df, "panel")
    wide_df = wide.pivot_map(
        panels_df, panel.cast("map<string, string>"), fixed_columns
    )
    reordered_df = reorder_columns(
        wide_df, "data_inicio", "data_fim", "data_coleta", "tipo_resumo"
    )
    Output.open(spark, output_dir).csv(reordered_df, "sales_summary", QUOTE_ALL)
    metrics = (NUMBER(panel[name]).alias(name) for name in ("quantidade", "total"))
    return panels_df.select(*fixed_columns, *metrics)
