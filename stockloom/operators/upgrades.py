"""Migrate snapshots from legacy table schemas to the current ones without data loss."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stockloom.operators.merge import with_defaults
from stockloom.schema import IMAGE_ENTITIES, IMAGES, STORED_TABLES

# Legacy table and column names mapped to their current names.
RENAMED_TABLES = {"product_variant": "product_variants"}
RENAMED_COLUMNS = {
    "products": {"description": "short_desc", "full_description": "full_desc"}
}

# The table that stored each image with its product id, before variant images were supported.
LEGACY_IMAGE_TABLE = "product_images"


def upgrade_table(
    table_name: str, df: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Migrate a legacy table and return the resulting tables by name. An up-to-date table is returned unchanged.

    Obsolete columns are dropped, and missing columns are filled with their defaults.
    """
    if table_name == LEGACY_IMAGE_TABLE:
        # Each legacy row becomes one image and one link that both reuse its id, so no shuffle is needed.
        links = df.selectExpr("*", "id AS image_id", "product_id AS entity_id")
        return {
            table.name: with_defaults(links, table, as_of)
            for table in (IMAGES, IMAGE_ENTITIES)
        }
    table = STORED_TABLES[RENAMED_TABLES.get(table_name, table_name)]
    renames = {
        old: new
        for old, new in RENAMED_COLUMNS.get(table.name, {}).items()
        if new not in df.columns
    }
    return {table.name: with_defaults(df.withColumnsRenamed(renames), table, as_of)}
