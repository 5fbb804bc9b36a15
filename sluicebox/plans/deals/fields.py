"""Build custom field mappings and decode the hashed field keys and option ids on deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.names import rename, slug
from sluicebox.functions.text import SPACE_CLASS, matches
from sluicebox.operators import wide
from sluicebox.operators.columns import columns_except
from sluicebox.operators.dedupe import keep_last
from sluicebox.operators.options import decode_options
from sluicebox.session import map_concurrently, run_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

# Field types whose values are dropdown option ids.
OPTION_FIELD_TYPES = ("enum", "set", "status", "varchar_options")
HASHED_KEY_PATTERN = "[0-9a-f]{40}"


def field_dictionary_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the field-to-column-name and option-to-label mapping tables.

    Analysts need these to trace a column back to its field. Writes ``field_mapping`` and
    ``option_mapping``, and returns them joined.
    """
    fields = read_table(spark, data_dir, "crm_fields")
    field_mapping, option_mapping = _publish_dictionary(
        fields, Output.open(spark, output_dir)
    )
    return field_mapping.drop("field_name").join(option_mapping, "field_id", "left")


def deal_custom_field_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace deals' hashed field keys with names, and option ids with labels.

    An id missing from the field's own options falls back to the label from the newest field that
    defines it, or is left unchanged if none does. Writes ``deals`` with one column per field and
    returns one row per deal row and field.
    """
    out = Output.open(spark, output_dir)
    deals = read_table(spark, data_dir, "deals")
    field_mapping, option_mapping = _publish_dictionary(
        read_table(spark, data_dir, "crm_fields"), out
    )
    deal_fields = field_mapping.filter(F.col("entity") == "deal")
    deal_options, fallback_options = map_concurrently(
        spark,
        materialize,
        [
            option_mapping.join(deal_fields, "field_id"),
            keep_last(option_mapping, ["option_id"], ["field_id"]),
        ],
    )
    decoded_fields, decoded_deals = decode_options(
        deals, "row_seq", "custom_fields", deal_options, fallback_options
    )

    keys = deals.select(
        F.explode("custom_fields.field_key").alias("field_key")
    ).dropna()
    header = _with_field_names(keys.distinct(), deal_fields)
    header = wide.collect_columns(header.orderBy("column_name", "field_key"))
    column_by_key = {row.field_key: row.column_name for row in header}
    standard_columns = columns_except(deals, "custom_fields")
    out.table(
        wide.expand_map_to_columns(
            decoded_deals,
            "custom_fields",
            list(column_by_key),
            standard_columns,
            column_by_key.get,
        ),
        "deals",
    )
    return _with_field_names(decoded_fields, deal_fields).select(
        "row_seq", "field_key", "field_name", "decoded"
    )


def unmapped_option_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric custom field codes with no matching option, including comma-separated ones.

    They usually belong to deleted options and would appear as raw numbers in reports.
    """
    fields = read_table(spark, data_dir, "crm_fields")
    padded_code = f"{SPACE_CLASS}*[0-9]+{SPACE_CLASS}*"
    codes = (
        read_table(spark, data_dir, "deals")
        .select("row_seq", F.inline("custom_fields"))
        .dropna(subset="field_key")
        .withColumn("value", F.explode("field_values"))
        .filter(matches("value", f"[0-9]+|{padded_code}(?:,{padded_code})++"))
        .withColumn(
            "code", F.explode(F.regexp_extract_all("value", F.lit("[0-9]+"), 0))
        )
    )
    return (
        codes.join(
            fields.select(F.explode("field_options.id").alias("code")),
            "code",
            "left_anti",
        )
        .groupBy("field_key", "code")
        .agg(F.count("*").alias("occurrences"), F.min("row_seq").alias("first_row_seq"))
        .join(fields.filter(F.col("entity") == "deal"), "field_key", "left")
        .select("field_key", "code", "field_name", "occurrences", "first_row_seq")
    )


def build_field_mapping(fields: DataFrame) -> DataFrame:
    """Map each field to a slugified ``field_name`` and a ``column_name`` unique within its entity.

    A custom field gets a suffix if a standard field has the same name. If names still collide, the
    oldest field keeps the name and the others get a suffix.
    """
    is_standard = F.col("edit_flag").eqNullSafe(False)
    shadows_standard = ~is_standard & F.bool_or(is_standard).over(
        Window.partitionBy("field_name")
    )
    custom_name = F.concat(
        "field_name", F.lit("_custom_"), F.substring("field_id", 1, 8)
    )
    collision_window = Window.partitionBy("entity", "column_name").orderBy("field_id")
    alt_name = F.concat("column_name", F.lit("_alt_"), F.substring("field_key", 1, 6))
    is_duplicate = F.row_number().over(collision_window) > 1
    return (
        fields.withColumn("field_name", rename("field_name", slug))
        .withColumn(
            "column_name",
            F.when(shadows_standard, custom_name).otherwise(F.col("field_name")),
        )
        .withColumn(
            "column_name",
            F.when(is_duplicate, alt_name).otherwise(F.col("column_name")),
        )
        .select("field_id", "entity", "field_key", "field_name", "column_name")
    )


def field_options(fields: DataFrame) -> DataFrame:
    """Return dropdown options that have an id and a label, keeping the last per field and id."""
    options = (
        fields.filter(F.col("field_type").isin(*OPTION_FIELD_TYPES))
        .select("field_id", F.posexplode("field_options").alias("position", "option"))
        .select("field_id", "position", "option.*")
        .filter((F.col("id") != "") & (F.col("label") != ""))
    )
    return keep_last(options, ["field_id", "id"], ["position"]).select(
        "field_id",
        F.col("id").alias("option_id"),
        rename("label", slug).alias("option_label"),
    )


def _publish_dictionary(fields: DataFrame, out: Output) -> list[DataFrame]:
    return run_concurrently(
        out.spark,
        lambda: out.table(build_field_mapping(fields), "field_mapping"),
        lambda: out.table(field_options(fields), "option_mapping"),
    )


def _with_field_names(keys: DataFrame, fields: DataFrame) -> DataFrame:
    """Add ``field_name`` and ``column_name``, deriving both from the key if it is unmapped."""
    short_name = F.concat(F.lit("campo_"), F.substring("field_key", 1, 6))
    fallback_name = F.when(
        matches("field_key", HASHED_KEY_PATTERN), short_name
    ).otherwise(F.col("field_key"))
    name_columns = {
        name: F.coalesce(name, fallback_name) for name in ("field_name", "column_name")
    }
    return keys.join(fields, "field_key", "left").withColumns(name_columns)
