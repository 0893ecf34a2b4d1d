"""Storefront queries: product cards, listing pages, galleries and detail documents.

Child tables are aggregated to one row per owner before they are joined, so no join fans out.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    to_json,
)

from stockloom.functions.json_shapes import TEXT, decode_json
from stockloom.operators.joins import lookup_join, semi_join
from stockloom.operators.ordering import (
    find_hot_groups,
    number_rows,
    build_ordered_groups,
)
from stockloom.runtime import materialize
from stockloom.schema import PRODUCT, VARIANT

PAGE_SIZE = 15
MAX_PAGE_SIZE = 100

# Pages that start within this many rows use a top-k scan; deeper pages require numbering all rows.
_MAX_SHALLOW_PAGE_ROWS = 1000

# Up to this many ids are pushed down as a scan filter; larger sets are filtered by the join.
_MAX_PUSHDOWN_IDS = 1000

CATALOG_TABLES = ("products", "product_variants", "image_entities", "images")
OWNER_KEY = ("entity_type", "entity_id")
CARD_COLUMNS = (
    "uuid",
    "sku",
    "name",
    "slug",
    "price",
    "original_price",
    "stock_count",
    "short_desc",
    "variant_count",
    "primary_image_url",
    "has_variant",
)
SPECS_JSON_SCHEMA = [{"spec_name": TEXT, "spec_value": TEXT}]

# Display order of image links: sort_order with nulls last, then link id.
_LINK_ORDER = "sort_order IS NULL AS unordered, sort_order, link_id"


@dataclass(frozen=True)
class Catalog:
    """The four storefront source tables, in the order of ``CATALOG_TABLES``."""

    products: DataFrame
    variants: DataFrame
    links: DataFrame
    images: DataFrame

    def narrowed_to(self, products: DataFrame) -> Catalog:
        """Filter the catalog to a small set of products.

        Each level is materialized before the next is read, so Spark knows that it is small and
        filters the next table during the scan instead of shuffling it.
        """
        products = materialize(products)
        variants = materialize(
            semi_join(self.variants, products.selectExpr("id AS product_id"))
        )
        links = materialize(
            semi_join(
                self.links, union_image_owners(products, variants).select(*OWNER_KEY)
            )
        )
        return replace(self, products=products, variants=variants, links=links)

    def with_uuids(self, uuids: Iterable[str] | DataFrame | None) -> Catalog:
        """Filter the catalog to the given product UUIDs, or return it unchanged if ``uuids`` is None."""
        return (
            self
            if uuids is None
            else self.narrowed_to(find_by_key(self.products, "uuid", uuids))
        )


def find_by_key(df: DataFrame, column: str, values: Iterable | DataFrame) -> DataFrame:
    """Return rows whose ``column`` is in ``values``: a short list, or a single-column DataFrame of any size."""
    if isinstance(values, DataFrame):
        return semi_join(df, values.toDF(column).distinct())
    return df.filter(col(column).isin(list(values)))


def filter_sellable(products: DataFrame) -> DataFrame:
    """Return products that are ready for sale, including out-of-stock ones."""
    return products.filter("ready_for_sale")


def union_image_owners(
    products: DataFrame, variants: DataFrame, *columns: str
) -> DataFrame:
    """Union products and variants, keyed by ``OWNER_KEY`` to match the image links."""
    return products.selectExpr(
        f"'{PRODUCT}' AS entity_type", "id AS entity_id", *columns
    ).unionByName(
        variants.selectExpr(f"'{VARIANT}' AS entity_type", "id AS entity_id", *columns)
    )


def join_links_to_images(links: DataFrame, images: DataFrame) -> DataFrame:
    """Inner join links to images to add ``url``, renaming the link's ``id`` to ``link_id``."""
    urls = images.selectExpr("id AS image_id", "url")
    return lookup_join(
        links.withColumnRenamed("id", "link_id"), urls, "image_id", "inner"
    )


def get_primary_images(links: DataFrame, images: DataFrame) -> DataFrame:
    """Return each owner's first primary image link and its number of primary links."""
    candidates = join_links_to_images(links.filter("is_primary"), images)
    first_link = expr(f"min(struct({_LINK_ORDER}, image_id, url)) AS chosen")
    per_owner = candidates.groupBy(*OWNER_KEY).agg(
        first_link, count("*").alias("primaries")
    )
    return per_owner.selectExpr(
        *OWNER_KEY, "chosen.link_id", "chosen.image_id", "chosen.url", "primaries"
    )


def build_galleries(links: DataFrame, images: DataFrame) -> DataFrame:
    """Return each owner's images with their ``position``. A null ``sort_order`` sorts last but is output as 0."""
    linked_images = join_links_to_images(links, images).selectExpr(
        "link_id", *OWNER_KEY, "url", "is_primary", "sort_order"
    )
    order_by = [asc_nulls_last("sort_order"), "link_id"]
    ranked = (
        build_ordered_groups(
            linked_images, OWNER_KEY, order_by, find_hot_groups(links, OWNER_KEY)
        )
        .numbered("position")
        .result()
    )
    return ranked.selectExpr(
        "link_id",
        *OWNER_KEY,
        "int(position)",
        "url",
        "is_primary",
        "coalesce(sort_order, 0) AS sort_order",
    )


def count_variants(variants: DataFrame) -> DataFrame:
    """Count variants per product. Products without variants are omitted."""
    return variants.groupBy("product_id").agg(count("*").alias("variant_count"))


def build_product_cards(catalog: Catalog) -> DataFrame:
    """Return the catalog's products with all ``CARD_COLUMNS`` populated."""
    variant_counts = count_variants(catalog.variants).withColumnRenamed(
        "product_id", "id"
    )
    image_urls = _get_primary_image_urls(catalog, PRODUCT).toDF(
        "id", "primary_image_url"
    )
    return (
        catalog.products.join(variant_counts, "id", "left")
        .join(image_urls, "id", "left")
        .fillna({"slug": "", "variant_count": 0})
        .withColumn("has_variant", expr("variant_count > 0"))
    )


def get_top_cards(
    catalog: Catalog, ranking: DataFrame, limit: int, first_place: int = 1
) -> DataFrame:
    """Return cards for the first ``limit`` ids in a sorted ``ranking``, with its columns and a ``place`` rank.

    At most one page of ids is collected to the driver and pushed down as filters on the other tables.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"a list holds between 1 and {MAX_PAGE_SIZE} cards")
    top_rows = ranking.limit(limit).toArrow()
    ids = top_rows["id"].to_pylist()
    ranks = pa.array(range(first_place, first_place + len(top_rows)), pa.int64())
    ranked = ranking.sparkSession.createDataFrame(
        top_rows.append_column("place", ranks)
    )
    links = find_by_key(catalog.links, "entity_id", ids).filter("is_primary")
    image_ids = [
        image_id
        for (image_id,) in links.select("image_id")
        .orderBy("image_id")
        .take(_MAX_PUSHDOWN_IDS + 1)
    ]
    filtered_catalog = Catalog(
        find_by_key(catalog.products, "id", ids).join(ranked, "id"),
        find_by_key(catalog.variants, "product_id", ids),
        links,
        (
            find_by_key(catalog.images, "id", image_ids)
            if len(image_ids) <= _MAX_PUSHDOWN_IDS
            else catalog.images
        ),
    )
    return build_product_cards(filtered_catalog).orderBy("place").limit(limit)


def build_listing_pages(catalog: Catalog, per_page: int = PAGE_SIZE) -> DataFrame:
    """Build a card for every sellable product, assigning ``page`` and ``position`` newest first."""
    _validate_page_args(1, per_page)
    sellable = filter_sellable(catalog.products)
    cards = build_product_cards(
        replace(catalog, products=sellable.join(_rank_listing_products(sellable), "id"))
    )
    return _paginate(cards, per_page)


def get_listing_page(
    catalog: Catalog, page: int = 1, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of ``build_listing_pages`` in display order. Only that page's cards are built."""
    _validate_page_args(page, per_page)
    sellable = filter_sellable(catalog.products)
    offset = (page - 1) * per_page
    if offset < _MAX_SHALLOW_PAGE_ROWS:
        ranking = (
            sellable.select("id", "created_at")
            .orderBy(desc("created_at"), "id")
            .offset(offset)
        )
    else:
        ranking = (
            _rank_listing_products(sellable)
            .filter(col("place") > offset)
            .orderBy("place")
        )
    return _paginate(
        get_top_cards(catalog, ranking.select("id"), per_page, first_place=offset + 1),
        per_page,
    )


def get_variants_with_image(catalog: Catalog) -> DataFrame:
    """Return variants with ``image_url``: their own primary image or an empty string, never the parent's image."""
    image_urls = _get_primary_image_urls(catalog, VARIANT).toDF("id", "image_url")
    return catalog.variants.join(image_urls, "id", "left").fillna(
        "", ["uuid", "image_url"]
    )


def build_variant_lists(
    catalog: Catalog, uuids: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Return the variants of sellable products, with ``position`` ordered by name within each product."""
    catalog = catalog.with_uuids(uuids)
    columns = ("sku", "name", "stock_count", "price", "uuid", "image_url")
    parents = filter_sellable(catalog.products).selectExpr(
        "id AS product_id", "uuid AS product_uuid"
    )
    variants = get_variants_with_image(catalog).selectExpr("id", "product_id", *columns)
    sellable_variants = lookup_join(variants, parents, "product_id", "inner")
    by_product = build_ordered_groups(
        sellable_variants,
        ["product_id"],
        ["name", "id"],
        find_hot_groups(catalog.variants, ["product_id"]),
    )
    return (
        by_product.numbered("position")
        .result()
        .selectExpr("product_uuid", "int(position)", *columns)
    )


def with_parsed_specs(products: DataFrame) -> DataFrame:
    """Parse the ``specs`` JSON into an array of ``(name, value)`` structs and add a ``well_formed`` flag."""
    decoded = decode_json(
        products.fillna({"specs": "null"}), "specs", SPECS_JSON_SCHEMA, "stored_specs"
    )
    specs_sql = """coalesce(transform(stored_specs, spec -> struct(
        coalesce(spec.spec_name, '') AS name, coalesce(spec.spec_value, '') AS value)), array())"""
    return decoded.withColumn("specs", expr(specs_sql)).drop("stored_specs")


def spec_rows(products: DataFrame) -> DataFrame:
    """Explode specs into one row each, numbered from 1. Malformed specs produce a single row at position 0."""
    parsed = with_parsed_specs(products.selectExpr("id AS product_id", "specs"))
    exploded = parsed.selectExpr(
        "product_id", "posexplode_outer(specs) AS (index, spec)", "well_formed"
    )
    return exploded.filter("index IS NOT NULL OR NOT well_formed").selectExpr(
        "product_id",
        "coalesce(index + 1, 0) AS position",
        "spec.name",
        "spec.value",
        "well_formed",
    )


def find_malformed_specs(products: DataFrame) -> DataFrame:
    """Return sellable products that get no document because their specs do not match the schema."""
    sellable = filter_sellable(products).selectExpr(
        "id AS product_id", "sku", "specs", "specs AS raw_specs"
    )
    return (
        with_parsed_specs(sellable)
        .filter("NOT well_formed")
        .select("product_id", "sku", "raw_specs")
    )


def nest_children(
    children: DataFrame, parent_key: str, order_by: str, fields: str
) -> DataFrame:
    """Collect ``fields`` into one sorted array per parent. Use only when the output needs the list in a single row."""
    sorted_children_sql = (
        f"sort_array(collect_list(struct({order_by}, struct({fields}) AS child))).child"
    )
    return children.groupBy(parent_key).agg(expr(sorted_children_sql))


def build_product_documents(
    catalog: Catalog, uuids: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Build one nested row per sellable product with well-formed specs, optionally filtered by ``uuids``."""
    products = (
        catalog.products
        if uuids is None
        else find_by_key(catalog.products, "uuid", uuids)
    )
    valid_products = with_parsed_specs(filter_sellable(products)).filter("well_formed")
    # Collect arrays for these products only, so a huge gallery on an excluded product uses no memory.
    if uuids is None:
        links = semi_join(
            catalog.links.filter(col("entity_type") == PRODUCT),
            valid_products.selectExpr("id AS entity_id"),
        )
        filtered_catalog = replace(
            catalog,
            variants=semi_join(
                catalog.variants, valid_products.selectExpr("id AS product_id")
            ),
        )
    else:
        filtered_catalog = catalog.narrowed_to(valid_products)
        valid_products = filtered_catalog.products
        links = filtered_catalog.links.filter(col("entity_type") == PRODUCT)
    gallery = nest_children(
        join_links_to_images(links, catalog.images),
        "entity_id",
        _LINK_ORDER,
        "url, is_primary",
    )
    variant_fields = "name, sku, stock_count, image_url, price, uuid"
    variants = nest_children(
        get_variants_with_image(filtered_catalog),
        "product_id",
        "name, id",
        variant_fields,
    )
    return (
        valid_products.join(gallery.toDF("id", "images"), "id", "left")
        .join(variants.toDF("id", "variants"), "id", "left")
        .fillna("", ["slug", "short_desc", "full_desc"])
        .selectExpr(
            "uuid",
            "sku",
            "name",
            "slug",
            "price",
            "original_price",
            "short_desc",
            "full_desc",
            "stock_count",
            "coalesce(images, array()) AS images",
            "specs",
            "coalesce(variants, array()) AS variants",
        )
    )


def to_json_responses(df: DataFrame) -> DataFrame:
    """Serialize each row as the storefront API's ``{"data": ..., "errors": null}``, keeping nulls and empty arrays."""
    return df.select(json_response_expr(df.columns))


def json_response_expr(columns: Iterable[str]) -> Column:
    """Build the ``document`` column for ``to_json_responses``, with ``columns`` as its data payload."""
    response = struct(
        struct(*columns).alias("data"), lit(None).cast("string").alias("errors")
    )
    return to_json(response, {"ignoreNullFields": "false"}).alias("document")


def find_image_coverage_issues(catalog: Catalog) -> DataFrame:
    """Return sellable products and their variants that do not have exactly one primary image."""
    sellable = filter_sellable(catalog.products)
    owners = union_image_owners(
        sellable,
        semi_join(catalog.variants, sellable.selectExpr("id AS product_id")),
        "sku",
    )
    per_owner = join_links_to_images(catalog.links, catalog.images).groupBy(*OWNER_KEY)
    counts = per_owner.agg(
        count("*").alias("links"), count_if("is_primary").alias("primaries")
    )
    problem_sql = "CASE 0 WHEN links THEN 'no_image' WHEN primaries THEN 'no_primary' ELSE 'several_primaries' END"
    owners_with_counts = owners.join(counts, list(OWNER_KEY), "left").fillna(
        0, ["links", "primaries"]
    )
    return owners_with_counts.filter("primaries != 1").withColumn(
        "problem", expr(problem_sql)
    )


def _get_primary_image_urls(catalog: Catalog, entity_type: str) -> DataFrame:
    """Like ``get_primary_images`` for one entity type, but partitioned by ``entity_id`` alone for the next join."""
    links = catalog.links.filter(f"is_primary AND entity_type = '{entity_type}'")
    first_url = expr(f"min(struct({_LINK_ORDER}, url)).url")
    return (
        join_links_to_images(links, catalog.images).groupBy("entity_id").agg(first_url)
    )


def _rank_listing_products(products: DataFrame) -> DataFrame:
    """Compute each product's listing rank as ``place``. Only the sort key columns go through the sort."""
    sort_keys = products.select("id", "created_at")
    return number_rows(sort_keys, [desc("created_at"), "id"], "place").drop(
        "created_at"
    )


def _paginate(cards: DataFrame, per_page: int) -> DataFrame:
    page_sql = f"(place - 1) DIV {per_page} + 1"
    position_sql = f"int((place - 1) % {per_page} + 1)"
    return cards.selectExpr(
        f"{page_sql} AS page", f"{position_sql} AS position", *CARD_COLUMNS
    )


def _validate_page_args(page: int, per_page: int) -> None:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= per_page <= MAX_PAGE_SIZE:
        raise ValueError(f"per_page must lie between 1 and {MAX_PAGE_SIZE}")
