"""Static JSON export of the storefront's product pages."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.catalog import (
    Catalog,
    to_json_responses,
    find_malformed_specs,
    build_product_documents,
)
from stockloom.sources.files import to_arrow_uri, write_atomically
from stockloom.sources.warehouse import Warehouse

DOCUMENTS = "product_documents_json"
SKIPPED = "product_documents_skipped"

# Pointer file with the name of the latest export directory. It is the only warehouse path readers need to know.
CURRENT_EXPORT = f"{DOCUMENTS}/current.txt"


def export_documents(warehouse: Warehouse, catalog: Catalog) -> str:
    """Export all product documents as UTF-8 JSON Lines and return the output directory.

    Products skipped for malformed specs are listed alongside the export. A rerun replaces both atomically and then
    points ``CURRENT_EXPORT`` at the new directory, so readers never see a partial export or a mix of two.
    """
    skipped = find_malformed_specs(catalog.products).selectExpr(
        "to_json(struct(*)) AS product"
    )
    documents = to_json_responses(build_product_documents(catalog))
    warehouse.publish(
        replace={DOCUMENTS: documents, SKIPPED: skipped}, file_format="text"
    )
    (export_dir,) = warehouse.folders(DOCUMENTS)
    filesystem, pointer_path = fs.FileSystem.from_uri(
        to_arrow_uri(warehouse.spark, f"{warehouse.root}/{CURRENT_EXPORT}")
    )
    write_atomically(filesystem, pointer_path, export_dir.rpartition("/")[2].encode())
    return export_dir


def read_export(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Read the lines of the latest export into a ``value`` column."""
    (latest_dir,) = spark.read.text(f"{warehouse_root}/{CURRENT_EXPORT}").first()
    return spark.read.text(f"{warehouse_root}/{DOCUMENTS}/{latest_dir}")
