"""Read landed tables, each a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import configure

_ACTIONS_TYPE = "array<struct<action_type: string, value: string>>"

# Schemas for tables whose columns the jobs rely on. Free-form exports use their embedded schema.
SCHEMAS = {
    "ad_insights": f"""
        row_seq bigint, account_id bigint, account_name string, ad_id bigint, ad_name string,
        adset_name string, campaign_name string, objective string, date_start date, age string,
        gender string, impressions string, reach string, clicks string, spend string, ctr string,
        frequency string, actions {_ACTIONS_TYPE}, action_values {_ACTIONS_TYPE},
        cost_per_action_type {_ACTIONS_TYPE}""",
    "search_ad_rows": """
        row_seq bigint, report string, report_date date, account_id bigint, campaign_id bigint,
        campaign_name string, campaign_status string, channel_type string, ad_group_id bigint,
        ad_group_name string, keyword string, search_term string, location_type string,
        geo_city string, geo_region string, impressions bigint, clicks bigint, cost_micros bigint,
        conversions double, ctr double""",
    "api_pages": """
        page_id bigint, run_id bigint, tenant string, endpoint string, parent_id string,
        page_no int, fetched_at timestamp, http_status int, elapsed_ms int, body string""",
    "landed_files": "file_id bigint, folder string, file_name string, content string",
    "deals": """
        row_seq bigint, deal_id bigint, tenant string, title string, status string, amount double,
        funnel_id string, stage_id string, owner_id string, origin_id string,
        lost_reason_id string, contact_id bigint, add_time timestamp, update_time timestamp,
        close_time timestamp, channel string, channel_id string, sdr string,
        custom_fields array<struct<field_key: string, field_values: array<string>>>,
        products_count int,
        products array<struct<product_id: bigint, name: string, quantity: int, item_price: double>>
        """,
    "deal_fragments": """
        row_seq bigint, object_id bigint, tenant string, group_no int, fetched_at timestamp,
        props array<struct<name: string, value: string>>""",
    "contacts": """
        row_seq bigint, contact_id bigint, tenant string, full_name string, cpf string,
        date_added string, is_client string, city string, notes string, emails array<string>,
        phones array<struct<phone: string, kind: string, has_chat: boolean>>, tags array<string>,
        custom_fields array<struct<label: string, value: string>>""",
    "webhook_events": """
        event_id bigint, tenant string, received_at timestamp, occurred_at timestamp,
        event_type string, email string, phone string, campaign_name string, payload string""",
    "crm_lookups": """
        kind string, code string, label string, parent_code string, order_nr int, active boolean,
        probability double, is_closed boolean""",
    "crm_fields": """
        field_id bigint, entity string, field_key string, field_name string, field_type string,
        edit_flag boolean, field_options array<struct<id: string, label: string>>""",
}
BYTES_PER_TRIGGER = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table. Also configures the session, since every job starts here."""
    configure(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a landed table as a file stream, oldest files first."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # The file stream source accepts a single file only if the path is a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_if_small(
    df: DataFrame, id_col: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A table with at least as many partitions as cores is not shuffled. Pass the underlying ``scan``
    if ``df`` is not a plain scan. Hash partitioning on the unique ``id_col`` avoids the sort that
    round-robin partitioning needs to be deterministic.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(parallelism, id_col) if num_partitions < parallelism else df
