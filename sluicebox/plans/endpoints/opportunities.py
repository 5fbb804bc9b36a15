"""Load opportunities, whose string fields may contain embedded JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import cells
from sluicebox.functions.base import literal_map, fill_null
from sluicebox.functions.dates import cut_timestamp_to_date
from sluicebox.functions.flatten import FlattenStyle
from sluicebox.functions.names import slug
from sluicebox.operators import wide
from sluicebox.operators.columns import backfill_aliases
from sluicebox.operators.documents import NUMBER, TEXT, with_json
from sluicebox.sinks.output import Output
from sluicebox.sources.pages import read_page_records
from sluicebox.storage import cached

# Maps opportunity status codes to display names.
STATUS_NAMES = {
    "1": "Em andamento",
    "2": "Ganha",
    "3": "Perdida",
    "4": "Cancelada",
    "5": "Prorrogada",
}
EMBEDDED_JSON_STYLE = FlattenStyle(key=slug, lists="objects", embedded_json=True)
# Opportunity column names that reports expect.
REPORT_COLUMNS = ("data_limite", "data_atualizacao", "data_criacao", "valor_total")

_LINEAGE_COLUMNS = ["page_id", "pos", "tenant"]
_OPPORTUNITY_SCHEMA = {
    "id": TEXT,
    "status": TEXT,
    "valorTotal": NUMBER,
    "dataLimite": TEXT,
    "extras": TEXT,
}
_EXTRAS_SCHEMA = {"origem": TEXT, "retorno": TEXT}


def opportunity_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export opportunities with status names, timestamps truncated to dates, and parsed extras.

    An ``extras`` value that is not a JSON object is kept as text. Writes the table
    ``opportunities`` with the returned columns followed by all record fields.
    """
    records_df = read_page_records(
        spark, data_dir, "oportunidades", _OPPORTUNITY_SCHEMA, EMBEDDED_JSON_STYLE
    )
    parsed_df = with_json(
        records_df.select(*_LINEAGE_COLUMNS, "record.*", "cells"),
        "opened",
        "extras",
        _EXTRAS_SCHEMA,
    )
    unknown_status = F.concat(F.lit("Status "), fill_null("status", "None"))
    status_name = F.coalesce(literal_map(STATUS_NAMES)[F.col("status")], unknown_status)
    export_df = parsed_df.select(
        *_LINEAGE_COLUMNS,
        F.col("id").alias("opportunity_id"),
        status_name.alias("status_texto"),
        F.col("valorTotal").alias("valor_total"),
        cut_timestamp_to_date("dataLimite").alias("data_limite"),
        F.col("opened.origem").alias("extras_origem"),
        cut_timestamp_to_date("opened.retorno").alias("extras_retorno"),
        F.when(F.col("opened").isNull(), F.col("extras")).alias("extras_text"),
        "cells",
    )
    return Output.open(spark, output_dir).whole_records(export_df, "opportunities")


def opportunity_wide_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all opportunity fields, including those in embedded JSON strings.

    Arrays of scalars are not flattened, timestamps are truncated to dates, and report columns are
    backfilled from their aliases without underscores. Writes ``opportunities_wide``.
    """
    records_df = read_page_records(
        spark, data_dir, "oportunidades", style=EMBEDDED_JSON_STYLE
    )
    date_truncated_cells = cells.transform_string_cells("cells", cut_timestamp_to_date)
    with cached(
        records_df.select(*_LINEAGE_COLUMNS, date_truncated_cells.alias("cells"))
    ) as flat_df:
        wide_df = backfill_aliases(
            wide.build_wide_table(flat_df, keep=_LINEAGE_COLUMNS), REPORT_COLUMNS
        )
        return Output.open(spark, output_dir).table(wide_df, "opportunities_wide")
