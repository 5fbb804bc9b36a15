"""Correct column types in cases that standard type inference gets wrong."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import dates, text
from sluicebox.functions.base import literal_map
from sluicebox.functions.numbers import whole_number
from sluicebox.operators import inference
from sluicebox.operators.columns import INTEGER_ID_PERCENT, unpivot_to_cells
from sluicebox.operators.free_dates import with_free_date
from sluicebox.plans.listings.table import read_listings, get_source_columns
from sluicebox.sinks.output import Output

ID_AND_COUNT_COLUMNS = (
    "codigo",
    "corretor_id",
    "agencia_id",
    "externo_id",
    "matricula",
    "dormitorios",
    "area",
)

# The schema produced by an earlier, more permissive type detector.
STORED_SCHEMA = {
    "data_cadastro": "DATE",
    "data_entrega": "DATE",
    "latitude": "DATE",
    "longitude": "DATE",
    "data_publicacao": "TIMESTAMP",
    "fuso": "TIMESTAMP",
}
# A coordinate column has one of these keywords in its name and meets the pattern match threshold.
COORDINATE_KEYWORDS = ("lat", "lng", "lon")
COORDINATE_THRESHOLD_PERCENT = 80
COORDINATE_PATTERN = "-?0*(?:180(?:[.,]0+)?|(?:1[0-7][0-9]|[0-9]{1,2})(?:[.,][0-9]+)?)"
YEARLESS_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}"
UTC_OFFSET_PATTERN = "[+-][0-9]{2}(?:[0-9]{2}|(?::[0-9]{2}){1,2})?"


def free_form_date_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each tenant's date and timestamp columns, including those with free-form dates.

    Counts ``standard`` dates and timestamps, ``free_form`` dates ('3 Jan 2024',
    '06/01/2024 04:30'), and ``incomplete`` free-form dates that lack a year or a day. A date type
    is suggested if most non-null values are dates, and assigned only if all are complete dates.
    """
    listings = read_listings(spark, data_dir)
    cells = inference.classify_cells(
        unpivot_to_cells(listings, get_source_columns(listings), ["tenant"])
    )
    pattern = F.col("pattern")
    free_date = F.col("free_date")
    parsed_df = with_free_date(
        cells, F.when(pattern == "string", F.col("value")), "free_date"
    )
    column_stats = parsed_df.groupBy("tenant", "column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(pattern.isin("date", "timestamp")).alias("standard"),
        F.count(free_date).alias("free_form"),
        F.count_if(free_date.isNotNull() & free_date["date"].isNull()).alias(
            "incomplete"
        ),
        F.count_if((pattern == "timestamp") | free_date["has_time"]).alias("with_time"),
    )
    date_count = F.col("standard") + F.col("free_form")
    date_type = F.when(F.col("with_time") > 0, "TIMESTAMP").otherwise("DATE")
    suggested_type = F.when(date_count * 2 > F.col("non_null"), date_type).otherwise(
        "STRING"
    )
    all_complete = date_count - F.col("incomplete") == F.col("non_null")
    final_type = F.when(all_complete, suggested_type).otherwise("STRING")
    return column_stats.withColumns(
        {"suggested_type": suggested_type, "final_type": final_type}
    )


def id_column_typing(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ID_AND_COUNT_COLUMNS
) -> DataFrame:
    """Determine per tenant which id and count columns can be cast to 64-bit integers.

    Exports write ids as '12.0', which would be inferred as floats. Columns ending in '_id' allow up
    to 20% of their values to be nulled as invalid; other columns allow none.
    """
    column_stats = (
        unpivot_to_cells(read_listings(spark, data_dir), columns, ["tenant"])
        .withColumn("cell", text.trim(text.words_to_null("cell", text.MISSING_TOKENS)))
        .withColumn("number", whole_number("cell"))
        .groupBy("tenant", "column_name")
        .agg(
            F.count("cell").alias("filled"),
            F.count("number").alias("whole"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    non_null_count = F.col("filled")
    integer_count = F.col("whole")
    threshold_percent = F.when(
        F.col("column_name").endswith("_id"), INTEGER_ID_PERCENT
    ).otherwise(100)
    is_castable = (non_null_count > 0) & (
        integer_count * 100 >= non_null_count * threshold_percent
    )
    return column_stats.select(
        "tenant",
        "column_name",
        non_null_count,
        integer_count,
        is_castable.alias("converted"),
        F.when(is_castable, non_null_count - integer_count)
        .otherwise(0)
        .alias("nulled"),
        *(
            F.when(is_castable, F.col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )


def schema_type_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_schema: Mapping[str, str] = STORED_SCHEMA,
) -> DataFrame:
    """Correct stored DATE and TIMESTAMP types that do not match each tenant's data.

    Columns with yearless dates or bare UTC offsets become STRING, and coordinates become FLOAT64.
    Writes the match statistics to ``corrections`` and the corrected types to ``schemas``.
    """
    out = Output.open(spark, output_dir)
    stored_type = literal_map(stored_schema)[F.col("column_name")]
    is_date = stored_type == "DATE"
    is_timestamp = stored_type == "TIMESTAMP"
    is_coordinate = is_date & F.col("column_name").isin(
        _find_coordinate_columns(stored_schema)
    )
    matches_pattern = (
        F.when(is_coordinate, text.matches("cell", COORDINATE_PATTERN))
        .when(is_date, text.matches("cell", YEARLESS_DATE_PATTERN))
        .when(is_timestamp, text.matches("cell", UTC_OFFSET_PATTERN))
    )
    has_timestamp_prefix = F.col("cell").rlike(
        rf"\A{dates.ISO_DATE}[ T]{dates.LENIENT_TIME_OF_DAY}"
    )
    match_stats = (
        unpivot_to_cells(
            read_listings(spark, data_dir), list(stored_schema), ["tenant"]
        )
        .withColumn("cell", text.trim_to_null("cell"))
        .groupBy("tenant", "column_name")
        .agg(
            F.count("cell").alias("checked"),
            F.count_if(matches_pattern).alias("hits"),
            F.count_if(is_timestamp & has_timestamp_prefix).alias("timestamps"),
        )
    )
    match_count = F.col("hits")
    final_type = (
        F.when((match_count == 0) | (F.col("timestamps") > 0), stored_type)
        .when(~is_coordinate, "STRING")
        .when(
            match_count * 100 >= F.col("checked") * COORDINATE_THRESHOLD_PERCENT,
            "FLOAT64",
        )
        .otherwise(stored_type)
    )
    types_df = match_stats.withColumn("final_type", final_type).drop("timestamps")
    corrections = out.table(types_df, "corrections")
    out.table(
        inference.schemas(corrections, list(stored_schema), ["tenant"]), "schemas"
    )
    return corrections


def _find_coordinate_columns(schema: Mapping[str, str]) -> list[str]:
    return [
        name
        for name in schema
        if any(keyword in name.lower() for keyword in COORDINATE_KEYWORDS)
    ]
