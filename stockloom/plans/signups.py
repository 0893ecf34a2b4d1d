"""Queries on the auth provider's webhook events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloom.jobs.signups import get_created_users, ingest_signups
from stockloom.operators import signups
from stockloom.runtime import materialize
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse


def user_signup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a user for each new identity whose email is not in use, and return the created users."""
    warehouse = Warehouse.trial(spark, data_dir)
    ingest_signups(warehouse, read_table(spark, data_dir, "user_events"))
    columns = (
        "auth_provider_id",
        "auth_provider",
        "id",
        "name",
        "email",
        "created_at",
        "delivery_id",
    )
    return get_created_users(warehouse).select(*columns)


def user_event_routing(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Return each delivery's outcome code and write rejected deliveries, with their raw body, to ``output``."""
    deliveries_df = materialize(
        signups.route_deliveries(read_table(spark, data_dir, "user_events"))
    )
    rejected_df = deliveries_df.filter(f"outcome != '{signups.ACCEPTED}'").select(
        *signups.ARRIVAL_ORDER, "outcome", "body"
    )
    (output or Warehouse.trial(spark)).publish({"refused_deliveries": rejected_df})
    return deliveries_df.select(
        "delivery_id", "outcome", "event_type", "auth_provider_id"
    )


def user_event_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user's display name, primary email and timestamps from each webhook event."""
    return signups.extract_profiles(read_table(spark, data_dir, "user_events"))


def locked_out_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities that signed up but have no account because their email belongs to another user."""
    return signups.find_locked_out_identities(
        *read_tables(spark, data_dir, "user_events", "shop_users")
    )


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sign-in identity to a group of probable duplicates, linked by shared emails."""
    return signups.link_identities(
        *read_tables(spark, data_dir, "user_events", "shop_users")
    )
