"""Decode dropdown option ids to labels in arrays of custom fields."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import literal_map, fill_null
from sluicebox.operators.aggregates import collect_ordered
from sluicebox.storage import materialize


def decode_options(
    df: DataFrame,
    row_id: str,
    column: str,
    field_options: DataFrame,
    shared_options: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Decode each field's values into a comma-separated string of labels, ``decoded``.

    Entries are deduplicated by field key, keeping the last. For fields that have options, each
    value is looked up in ``field_options``, then in ``shared_options``. Other values are unchanged.

    Rows are decoded map-side, using a lookup of the referenced labels collected to the driver. Its
    size is bounded by the option tables, regardless of row count. Only ids are shuffled, unless
    ``row_id`` has duplicates or nulls, in which case rows sharing an id are merged by position.

    Args:
        df: rows with ``row_id`` and ``column``, an array of field keys and values.
        field_options: ``field_key``, ``option_id`` and ``option_label``.
        shared_options: a unique ``option_id`` and its ``option_label``.

    Returns:
        A DataFrame with one row per ``row_id`` and ``field_key``, and ``df`` with ``column``
        replaced by a map of the decoded strings.
    """
    label_map = _build_label_map(df, column, field_options, shared_options)
    entries = arrays.last_per_key(column, "field_key")
    fields = F.transform(entries, lambda entry: _label_field(entry, label_map))
    if _is_unique_key(df, row_id):
        decoded = F.transform(fields, _decode_field)
        decoded_df = df.withColumn(column, F.map_from_entries(decoded))
        return df.select(row_id, F.inline(decoded)), decoded_df

    merged = materialize(_merge_fields(df.select(row_id, F.inline(fields)), row_id))
    field_map = F.map_from_entries(
        F.collect_list(F.struct("field_key", "decoded"))
    ).alias(column)
    return merged, df.drop(column).join(
        merged.groupBy(row_id).agg(field_map), row_id, "left"
    )


def _build_label_map(
    df: DataFrame, column: str, field_options: DataFrame, shared_options: DataFrame
) -> Column:
    """Build a literal map of field key -> option id -> labels, one per definition of that key.

    Map lookups in Spark are linear scans, so only options that occur in ``df`` are included.
    """
    field_options = field_options.select("field_key", "option_id", "option_label")
    shared_options = shared_options.select(
        "option_id", F.col("option_label").alias("shared")
    )
    dropdown_keys = F.broadcast(field_options.select("field_key").distinct())
    used_options = materialize(
        df.select(F.inline(column))
        .join(dropdown_keys, "field_key", "left_semi")
        .select("field_key", F.explode("field_values").alias("option_id"))
        .distinct()
    )
    label = F.coalesce("option_label", "shared")
    options = (
        used_options.join(field_options, ["field_key", "option_id"], "left")
        .join(shared_options, "option_id", "left")
        .filter(label.isNotNull())
        .groupBy("field_key", "option_id")
        .agg(collect_ordered(label))
    )
    labels_by_field = defaultdict(dict)
    for field_key, option_id, labels in options.collect():
        labels_by_field[field_key][option_id] = labels
    return literal_map(labels_by_field, "map<string, array<string> >")


def _label_field(entry: Column, label_map: Column) -> Column:
    key = entry["field_key"]
    values = entry["field_values"]
    labels = F.transform(
        values, lambda value: F.coalesce(label_map[key][value], F.array(value))
    )
    return F.struct(key.alias("field_key"), labels.alias("labels"))


def _decode_field(field: Column) -> Column:
    labels = F.array_compact(F.flatten(field["labels"]))
    decoded = F.when(F.array_size(labels) > 0, F.array_join(labels, ","))
    return F.struct(field["field_key"].alias("field_key"), decoded.alias("decoded"))


def _merge_fields(fields: DataFrame, row_id: str) -> DataFrame:
    values = fields.select(
        row_id, "field_key", F.posexplode_outer("labels").alias("index", "each")
    )
    labels = values.withColumn("label", F.explode_outer("each"))
    joined_labels = F.array_join(collect_ordered("label", fill_null("index", 0)), ",")
    decoded = F.when(F.count("label") > 0, joined_labels).alias("decoded")
    return labels.groupBy(row_id, "field_key").agg(decoded)


def _is_unique_key(df: DataFrame, column: str) -> bool:
    counts = df.groupBy(column).count()
    return counts.filter((F.col("count") > 1) | F.col(column).isNull()).isEmpty()
