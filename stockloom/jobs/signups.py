"""Ingest sign-up events into the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockloom.operators import signups
from stockloom.operators.joins import build_range_filter, not_yet_in
from stockloom.operators.keys import assign_ids, get_max_id
from stockloom.operators.merge import with_defaults
from stockloom.runtime import materialize, scratch_scope
from stockloom.schema import SHOP_USERS
from stockloom.sources.warehouse import Warehouse

ORIGINS = "signup_origins"
QUARANTINE = "signup_quarantine"


def ingest_signups(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a user for each new identity, and quarantine the failed deliveries with a reason.

    Events are deduplicated against the ids and emails in the users table, so replays add nothing, however
    late they arrive. The quarantine is sorted by ``delivery_id`` and read only over the id range of the new failures.
    """
    (users,) = warehouse.require(SHOP_USERS.name)
    with scratch_scope(warehouse.spark):
        deliveries = materialize(signups.route_deliveries(events), warehouse.spark)
        requests = materialize(signups.get_signup_requests(deliveries, users))
        new_users = signups.get_successful_signups(requests, users)
        new_users = assign_ids(
            new_users, signups.ARRIVAL_ORDER, get_max_id(users.select("id"))
        )
        rejected = signups.get_rejected_deliveries(deliveries, requests, new_users)
        if warehouse.has(QUARANTINE):
            rejected = materialize(rejected)
            quarantined = warehouse.table(QUARANTINE).filter(
                build_range_filter(rejected, "delivery_id")
            )
            rejected = not_yet_in(rejected, quarantined.select("delivery_id"))
        warehouse.publish(
            append={
                SHOP_USERS.name: with_defaults(
                    new_users, SHOP_USERS, col("received_at")
                ),
                ORIGINS: new_users.select("id", "delivery_id"),
                QUARANTINE: rejected,
            },
            sort_by={QUARANTINE: "delivery_id"},
        )


def get_created_users(warehouse: Warehouse) -> DataFrame:
    """Return the users created by sign-up events, each with the ``delivery_id`` of its event."""
    origins = warehouse.table(ORIGINS, layout="id bigint, delivery_id bigint")
    return warehouse.table(SHOP_USERS.name).join(origins, "id")
