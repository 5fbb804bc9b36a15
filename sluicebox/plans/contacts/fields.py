"""Column naming and pivoting for free-form contact custom fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import names
from sluicebox.operators import wide
from sluicebox.operators.aggregates import ordered_string_agg
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint, materialize

NAMING_RULES = (
    names.plain_name,
    names.camel_name,
    names.pascal_name,
    names.digit_name,
    names.squeezed_name,
)
RULES_BY_NAME = {
    rule.__name__: rule for rule in (names.slug, names.compact_name, *NAMING_RULES)
}


def key_name_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name for each field label under each source's naming rule.

    Existing tables use different naming rules; this shows where they agree and which names collide.
    """
    labels = read_table(spark, data_dir, "contacts").select(
        F.explode("custom_fields.label").alias("label")
    )
    return (
        labels.dropna()
        .groupBy("label")
        .agg(F.count("*").alias("uses"))
        .withColumns(
            {rule.__name__: names.rename("label", rule) for rule in NAMING_RULES}
        )
        .withColumn("short_name", names.short_name("label"))
    )


def contact_field_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    naming: str = "slug",
) -> DataFrame:
    """Pivot custom fields to one column per label, concatenating multiple values in arrival order.

    ``naming`` is a key of RULES_BY_NAME. If several labels map to the same column name, only the
    first in code point order is used. Writes ``contact_fields`` with one row per contact, including
    contacts without fields, and returns the populated cells in long format.
    """
    raw_contacts = read_table(spark, data_dir, "contacts")
    entries = (
        raw_contacts.select(
            "*", F.posexplode("custom_fields").alias("position", "entry")
        )
        .select("contact_id", "row_seq", "position", "entry.*")
        .dropna()
    )
    column_name = names.rename("label", RULES_BY_NAME[naming]).alias("column_name")
    labels = entries.select("label").distinct().select("label", column_name)
    column_mapping = materialize(
        labels.groupBy("column_name").agg(F.min("label").alias("label"))
    )
    # Filter after materializing, or predicate pushdown would run the naming rule on every entry.
    column_mapping = column_mapping.filter(F.col("column_name") != "")

    cell_keys = ["contact_id", "column_name"]
    mapped_entries = entries.join(column_mapping, "label")
    cells = checkpoint(
        ordered_string_agg(
            mapped_entries,
            cell_keys,
            ["row_seq", "position"],
            {"field_value": "value"},
            " ",
        )
    )
    field_map = F.map_from_entries(
        F.collect_list(F.struct("column_name", "field_value"))
    )
    contact_fields = cells.groupBy("contact_id").agg(field_map.alias("fields"))
    contacts = (
        raw_contacts.select("contact_id")
        .dropna()
        .distinct()
        .join(contact_fields, "contact_id", "left")
    )
    pivot_columns = wide.collect_names(
        column_mapping.select("column_name").orderBy("column_name")
    )
    pivoted = wide.expand_map_to_columns(
        contacts, "fields", pivot_columns, keep=["contact_id"]
    )
    Output.open(spark, output_dir).table(pivoted, "contact_fields")
    return cells
