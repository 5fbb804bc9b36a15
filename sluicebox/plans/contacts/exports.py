"""Contact tables for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays, text
from sluicebox.functions.base import fill_null
from sluicebox.operators.aggregates import ordered_string_agg
from sluicebox.operators.dedupe import keep_first
from sluicebox.operators.filters import has_id
from sluicebox.plans.deals.versions import current_deals
from sluicebox.session import run_concurrently
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table

LIST_SEPARATOR = "; "


def contact_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the first row per contact, with cleaned text and its e-mails and phones.

    Text has no nulls or line breaks, so the table opens cleanly in a spreadsheet. Writes
    ``contacts`` and reports how many rows were dropped as duplicates or for a missing id.
    """
    out = Output.open(spark, output_dir)
    rows = read_table(spark, data_dir, "contacts").select(
        "contact_id", "row_seq", "tenant", "full_name", "notes", "emails", "phones"
    )
    contacts = keep_first(
        rows.filter(has_id("contact_id")), ["contact_id"], ["row_seq"]
    )
    emails = arrays.filter_non_empty("emails")
    phones = arrays.filter_non_empty("phones.phone")
    first_phone = arrays.first("phones")
    chat_phones = F.filter("phones", lambda phone: phone["has_chat"])
    export = contacts.select(
        "contact_id",
        "tenant",
        text.export_text("full_name").alias("contact_name"),
        text.export_text("notes").alias("contact_notes"),
        fill_null(arrays.first("emails"), "").alias("primary_email"),
        fill_null(first_phone["phone"], "").alias("primary_phone"),
        fill_null(first_phone["kind"], "").alias("primary_phone_type"),
        arrays.join_non_null(emails, LIST_SEPARATOR).alias("all_emails"),
        arrays.join_non_null(phones, LIST_SEPARATOR).alias("all_phones"),
        arrays.length(emails).alias("emails_count"),
        arrays.length(phones).alias("phones_count"),
        arrays.length(chat_phones).alias("chat_phones_count"),
    )
    table, input_count = run_concurrently(
        spark, lambda: out.table(export, "contacts"), rows.count
    )
    output_count = table.count()
    out.report("contacts", rows=output_count, removed_rows=input_count - output_count)
    return table


def contact_deal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contact's won, lost, open and closed deals, and list their ids and outcomes.

    Uses the latest version of each deal and treats any status other than won or lost as open.
    Contacts without deals are kept.
    """
    versions = read_table(spark, data_dir, "deals")
    deals = current_deals(versions, "contact_id", "status", "close_time")
    status = F.col("status")
    outcome = (
        F.when(status == "won", "Won").when(status == "lost", "Lost").otherwise("Open")
    )
    string_columns = {
        "deal_ids": F.col("deal_id").cast("string"),
        "deal_win_statuses": outcome,
    }
    count_conditions = {
        "deals_count": F.lit(True),
        "won_deals_count": outcome == "Won",
        "lost_deals_count": outcome == "Lost",
        "open_deals_count": outcome == "Open",
        "closed_deals_count": F.col("close_time").isNotNull(),
    }
    summaries = ordered_string_agg(
        deals,
        ["contact_id"],
        ["deal_id"],
        string_columns,
        LIST_SEPARATOR,
        count_conditions,
    )
    contacts = (
        read_table(spark, data_dir, "contacts").select("contact_id").dropna().distinct()
    )
    return contacts.join(summaries, "contact_id", "left").select(
        "contact_id",
        *(fill_null(name, 0).alias(name) for name in count_conditions),
        *(fill_null(name, "").alias(name) for name in string_columns),
    )


def contact_value_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize each contact row's tax id, first phone number and client flag.

    Punctuation would prevent these columns from being compared or cast. Reports how many tax ids
    changed.
    """
    out = Output.open(spark, output_dir)
    contacts = read_table(spark, data_dir, "contacts").withColumn(
        "cpf_clean", text.tax_id("cpf")
    )
    cleaned = contacts.select(
        "row_seq",
        "cpf_clean",
        (fill_null("cpf", "") != F.col("cpf_clean")).alias("cpf_changed"),
        fill_null(text.digits_only(arrays.first("phones")["phone"]), "").alias(
            "phone_digits"
        ),
        text.flag_to_int("is_client").alias("is_client"),
    )
    out.report("contacts", changed_tax_ids=cleaned.filter("cpf_changed").count())
    return cleaned
