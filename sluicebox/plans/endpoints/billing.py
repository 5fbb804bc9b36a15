"""Load subscriptions and export sales from the billing platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.names import slug
from sluicebox.operators import wide
from sluicebox.operators.columns import columns_except
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.documents import NUMBER, TEXT
from sluicebox.operators.nested import explode_with_position
from sluicebox.sinks.output import Output
from sluicebox.sources.pages import SNAKE_CASE_STYLE, read_page_records
from sluicebox.storage import checkpoint

RESULT_DOCUMENT_TYPES = ("CPF", "CNPJ", "DOC")

_SUBSCRIPTION_SCHEMA = {"id": TEXT, "customer": TEXT, "cycle": TEXT, "value": NUMBER}
_PAYMENT_SCHEMA = {"id": TEXT, "status": TEXT, "dueDate": TEXT, "value": NUMBER}
_USER_SCHEMA = {
    "name": TEXT,
    "email": TEXT,
    "address": {"city": TEXT},
    "documents": [{"type": TEXT, "value": TEXT}],
}
_SALE_SCHEMA = {
    "transaction": TEXT,
    "product": {"name": TEXT},
    "users": [{"role": TEXT, "user": _USER_SCHEMA}],
}


def dependent_endpoint_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payments fetched per subscription and enrich them with subscription columns.

    Subscriptions are deduplicated, and payments with no matching subscription are dropped.
    Writes ``subscriptions`` and ``subscription_payments`` with all source fields, and returns the
    main payment columns.
    """
    out = Output.open(spark, output_dir)
    subscriptions = (
        read_page_records(
            spark, data_dir, "subscriptions", _SUBSCRIPTION_SCHEMA, SNAKE_CASE_STYLE
        )
        .select("tenant", "page_id", "pos", "record.*", "cells")
        .filter(F.col("id") != "")
    )
    deduplicated = keep_first(subscriptions, ["tenant", "id"], ["page_id", "pos"])
    parents = out.whole_records(deduplicated, "subscriptions")

    subscription_lookup = parents.select(
        "tenant", F.col("id").alias("parent_id"), "customer", "cycle"
    )
    payments = read_page_records(
        spark, data_dir, "subscription_payments", _PAYMENT_SCHEMA, SNAKE_CASE_STYLE
    )
    enriched_payments = payments.join(
        subscription_lookup, ["tenant", "parent_id"]
    ).select(
        "page_id",
        "pos",
        "tenant",
        "parent_id",
        F.col("record.id").alias("payment_id"),
        "record.status",
        F.col("record.dueDate").alias("due_date"),
        F.col("record.value").alias("amount"),
        "customer",
        F.col("cycle").alias("billing_cycle"),
        "cells",
    )
    return out.whole_records(enriched_payments, "subscription_payments")


def sale_user_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per sale participant, with one column per identity document type.

    Multiple documents of the same type become a JSON array. The ``sale_users`` CSV table includes
    every type found; the returned DataFrame includes only the three common ones.
    """
    sales = read_page_records(spark, data_dir, "sale_users", _SALE_SCHEMA).select(
        "page_id", "pos", "tenant", "record.*"
    )
    user = F.col("participant.user")
    values_by_type = arrays.group_values(user["documents"], "type", "value")
    documents = F.transform_values(
        values_by_type, lambda _, values: arrays.to_scalar_or_json(values)
    )
    participants = checkpoint(
        explode_with_position(sales, "users", "participant", "user_no").select(
            "page_id",
            "pos",
            "tenant",
            "user_no",
            F.col("transaction").alias("transaction_code"),
            F.col("product.name").alias("product_name"),
            F.col("participant.role").alias("user_role"),
            user["name"].alias("user_name"),
            user["email"].alias("user_email"),
            user["address"]["city"].alias("user_city"),
            documents.alias("documents"),
        )
    )
    base_columns = columns_except(participants, "documents")
    pivoted = wide.pivot_map(
        participants, "documents", base_columns, _document_column_name
    )
    Output.open(spark, output_dir).csv(pivoted, "sale_users")
    document_columns = (
        F.col("documents")[doc_type].alias(_document_column_name(doc_type))
        for doc_type in RESULT_DOCUMENT_TYPES
    )
    return participants.select(*base_columns, *document_columns)


def _document_column_name(document_type: str) -> str:
    return f"document_{slug(document_type)}"
