"""Detect product pages invalidated by catalog changes.

A page shows a product, its variants, and the images linked to either. Changes therefore propagate
from images to links, from links to their owners, and from variants to their parent products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockloom.operators.catalog import (
    OWNER_KEY,
    Catalog,
    json_response_expr,
    build_product_documents,
)
from stockloom.operators.joins import semi_join, union_all
from stockloom.runtime import materialize
from stockloom.schema import PRODUCT, VARIANT

# All other columns are assumed to be rendered, so a new column may cause extra work but never a stale page.
_NON_RENDERED_COLUMNS = (
    "created_at",
    "updated_at",
    "reserved_count",
    "category",
    "alt_text",
)


def render_pages(catalog: Catalog, uuids: DataFrame | None = None) -> DataFrame:
    """Return ``uuid``, ``sku`` and the JSON response ``document`` of each page, optionally limited to ``uuids``."""
    documents = build_product_documents(catalog, uuids)
    return documents.select("uuid", "sku", json_response_expr(documents.columns))


def find_stale_uuids(before: Catalog, after: Catalog, current: Catalog) -> DataFrame:
    """Return the public ids of pages that may differ between two catalog versions.

    ``before`` and ``after`` may omit unchanged rows, while ``current`` is the full snapshot of the later
    version. A reassigned variant or link invalidates both its old and its new owner.
    """
    changed_uuids = _find_changed_keys(before.products, after.products, "uuid")
    changed_variant_parents = _find_changed_keys(
        before.variants, after.variants, "product_id"
    )
    changed_image_ids = _find_changed_keys(before.images, after.images, "id").toDF(
        "image_id"
    )
    relinked_owners = _find_changed_keys(before.links, after.links, *OWNER_KEY)
    stale_owners = materialize(
        relinked_owners.union(
            semi_join(current.links, changed_image_ids).select(*OWNER_KEY)
        ).distinct()
    )

    def get_owner_ids(entity_type: str) -> DataFrame:
        return stale_owners.filter(col("entity_type") == entity_type).selectExpr(
            "entity_id AS id"
        )

    parent_ids = changed_variant_parents.union(
        semi_join(current.variants, get_owner_ids(VARIANT)).select("product_id")
    )
    affected_products = semi_join(
        current.products, get_owner_ids(PRODUCT).union(parent_ids).distinct()
    )
    return changed_uuids.union(affected_products.select("uuid")).distinct()


def diff_pages(
    old_pages: DataFrame, new_pages: DataFrame, uuids: DataFrame | None = None
) -> DataFrame:
    """Return differing pages with an ``action`` (``added``, ``changed`` or ``removed``) and any new ``document``.

    If given, ``uuids`` filters ``old_pages``. Old documents are hashed first, so only their digests are shuffled.
    """
    digest_expr = "unhex(sha2(document, 256))"
    old_digests = old_pages.selectExpr(
        "uuid", "sku AS old_sku", f"{digest_expr} AS old_digest"
    )
    # Use an inner join because the optimizer would push a semi join below the digest projection.
    old_digests = (
        old_digests
        if uuids is None
        else old_digests.join(uuids.select("uuid").distinct(), "uuid")
    )
    changes = new_pages.join(old_digests.hint("shuffle_hash"), "uuid", "full").filter(
        f"NOT old_digest <=> {digest_expr}"
    )
    action_expr = "CASE WHEN old_digest IS NULL THEN 'added' WHEN document IS NULL THEN 'removed' ELSE 'changed' END"
    return changes.selectExpr(
        "uuid", "coalesce(sku, old_sku) AS sku", f"{action_expr} AS action", "document"
    )


def _find_changed_keys(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` of rows present in only one version. Rows are shuffled as two 64-bit hashes."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(
        f"isnull(`{column}`), `{column}`"
        for column in after.drop(*_NON_RENDERED_COLUMNS).columns
    )
    hashes = (
        f"xxhash64(1, {hash_inputs}) AS high",
        f"xxhash64(2, {hash_inputs}) AS low",
    )
    signed = union_all(
        df.selectExpr(*keys, *hashes, f"{sign} AS sign")
        for df, sign in ((before, -1), (after, 1))
    )
    net_counts = signed.groupBy(*keys, "high", "low").agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.filter("balance != 0").select(*keys).distinct()
