"""Identity resolution across contacts and events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, fill_null
from sluicebox.functions.text import digits_only, trim_to_null
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import salted_join
from sluicebox.sinks.output import Output
from sluicebox.sources.tables import read_table
from sluicebox.storage import checkpoint

# Entered by sales staff when a form requires an e-mail and none is available.
PLACEHOLDER_EMAIL = "sem.email@nenhum.example"

_IDENTIFIER_KEYS = ["tenant", "kind", "identifier"]
_CLUSTER_KEYS = ["tenant", "cluster_id"]


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each tenant's contacts that are transitively linked by shared e-mails or phones.

    The cluster id is the smallest contact id in the cluster. Placeholder values are ignored.
    """
    contacts = read_table(spark, data_dir, "contacts").dropna(subset="contact_id")
    identifiers = checkpoint(_explode_identifiers(contacts))
    # Link contacts to the smallest contact id per identifier: a star graph instead of all pairs.
    shared_identifiers = (
        identifiers.groupBy(*_IDENTIFIER_KEYS)
        .agg(
            F.min("contact_id").alias("first_holder"),
            F.max("contact_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") < F.col("last_holder"))
    )
    edges = salted_join(identifiers, shared_identifiers, _IDENTIFIER_KEYS, ["row_seq"])
    components = connected_components(edges, "tenant", "contact_id", "first_holder")

    non_roots = components.toDF("tenant", "contact_id", "cluster_id")
    sizes = non_roots.groupBy(*_CLUSTER_KEYS).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = sizes.withColumn("contact_id", F.col("cluster_id"))
    clustered = salted_join(
        non_roots, sizes, _CLUSTER_KEYS, ["contact_id"]
    ).unionByName(roots)
    nodes = contacts.select("tenant", "contact_id").distinct()
    return nodes.join(clustered, ["tenant", "contact_id"], "left").select(
        "tenant",
        "contact_id",
        F.coalesce("cluster_id", "contact_id").alias("cluster_id"),
        fill_null("cluster_size", 1).alias("cluster_size"),
    )


def phone_contact_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each phone number in the incoming events matches one of the tenant's contacts.

    Sales staff use this to avoid creating duplicate contacts. Numbers are matched on digits only,
    and the earliest matching contact is returned. Writes the table ``phone_checks``.
    """
    join_keys = ["tenant", "phone_digits"]
    event_phones = (
        read_table(spark, data_dir, "webhook_events")
        .withColumn("phone_digits", digits_only("phone"))
        .filter(F.col("phone").rlike("[0-9]"))
        .groupBy(*join_keys)
        .agg(F.count_distinct("event_id").alias("events"))
    )
    contact_phones = (
        read_table(spark, data_dir, "contacts")
        .dropna(subset="contact_id")
        .withColumn("phone_digits", F.explode(F.transform("phones.phone", digits_only)))
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("contact_id").alias("holders"),
            F.min_by(F.struct("contact_id", "full_name"), "row_seq").alias("first"),
        )
    )
    phone_checks = event_phones.join(contact_phones, join_keys, "left").select(
        *join_keys,
        "events",
        F.col("holders").isNotNull().alias("contact_exists"),
        fill_null("holders", 0).alias("matching_contacts"),
        "first.*",
    )
    return Output.open(spark, output_dir).table(phone_checks, "phone_checks")


def email_key(email: ColumnLike) -> Column:
    """Normalize an e-mail for matching, returning null if it is blank or the placeholder."""
    return F.nullif(F.lower(trim_to_null(email)), F.lit(PLACEHOLDER_EMAIL))


def phone_key(phone: ColumnLike) -> Column:
    """Return a phone number's digits, or null if it has no digits or only zeros."""
    return F.when(F.rlike(phone, F.lit("[1-9]")), digits_only(phone))


def _explode_identifiers(contacts: DataFrame) -> DataFrame:
    """Explode contacts to one row per e-mail or phone; ``kind`` prevents cross-type matches."""
    identifier_arrays = F.array(
        F.transform("emails", email_key), F.transform("phones.phone", phone_key)
    )
    return (
        contacts.select("*", F.posexplode(identifier_arrays).alias("kind", "list"))
        .select(
            "tenant",
            "contact_id",
            "row_seq",
            "kind",
            F.explode("list").alias("identifier"),
        )
        .dropna(subset="identifier")
    )
