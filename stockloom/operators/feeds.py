"""Parse, validate and patch the two manually maintained inventory sheets.

A feed has one row per sheet row and export, ``(run_at, sheet, row_no, cells)``. Parsed rows store ``delta``
and ``price`` in types wide enough for any input; ``cast_to_table_types`` casts them to the target table types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from stockloom.functions.numbers import parse_leading_integer, parse_leading_price
from stockloom.functions.text import trim
from stockloom.operators.joins import lookup_join, union_all
from stockloom.schema import MAX_NAME_LENGTH, MAX_SKU_LENGTH, PRICE

PRODUCT_SHEET = "products"
VARIANT_SHEET = "variants"
SHEETS = (PRODUCT_SHEET, VARIANT_SHEET)

ROW_KEY = ("run_at", "sheet", "row_no")
# Sorting is fastest with the highest-cardinality column first.
CELL_KEY = ("row_no", "run_at", "sheet", "letter")

# Field name to sheet column letter. The stock column is write-only.
PRODUCT_COLUMN_LETTERS = {
    "sku": "A",
    "name": "B",
    "ready": "C",
    "short_desc": "D",
    "delta": "G",
    "stock": "H",
    "price": "L",
}
VARIANT_COLUMN_LETTERS = {
    "parent_sku": "A",
    "sku": "B",
    "name": "C",
    "delta": "D",
    "stock": "E",
    "price": "F",
}

# SQL predicates that are true when storing a row with the given ``stock`` would violate the rule.
ROW_RULES = {
    "sku_blank": "sku = ''",
    "sku_length": f"length(sku) > {MAX_SKU_LENGTH}",
    "name_length": f"length(name) > {MAX_NAME_LENGTH}",
    "price_negative": "price < 0",
    "price_overflow": f"try_cast(price AS {PRICE}) IS NULL",
    "stock_negative": "stock < 0",
    "stock_overflow": "try_cast(stock AS int) IS NULL",
}


def cell_text(column_letter: str) -> Column:
    """Return the trimmed text of a sheet column, or an empty string if the row is too short."""
    return trim(expr(f"coalesce(get(cells, {ord(column_letter) - ord('A')}), '')"))


def product_rows(feed: DataFrame) -> DataFrame:
    """Parse the product sheet into typed rows. Only an uppercase ``Y`` marks a product as ready for sale."""
    return _parse_sheet(feed, PRODUCT_SHEET, PRODUCT_COLUMN_LETTERS).selectExpr(
        "* EXCEPT (ready)", "ready = 'Y' AS ready_for_sale"
    )


def variant_rows(feed: DataFrame) -> DataFrame:
    """Parse the variant sheet into typed rows."""
    return _parse_sheet(feed, VARIANT_SHEET, VARIANT_COLUMN_LETTERS)


def cast_to_table_types(df: DataFrame) -> DataFrame:
    """Cast ``delta`` and ``price`` to the target table types. Values that overflow become null."""
    return df.withColumns(
        {
            "delta": expr("try_cast(delta AS int)"),
            "price": expr(f"try_cast(price AS {PRICE})"),
        }
    )


def count_parent_references(feed: DataFrame) -> DataFrame:
    """Count the variant rows that reference each parent SKU in each run."""
    parent_skus = variant_rows(feed).selectExpr("run_at", "parent_sku AS sku")
    reference_counts = parent_skus.groupBy("sku", "run_at").agg(
        count("*").alias("variant_rows")
    )
    return reference_counts.filter("sku != ''").select("run_at", "sku", "variant_rows")


def resolve_parents(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` and ``is_orphan`` to each variant row. Variants priced at 0 inherit the parent's price."""
    parents = products.selectExpr("sku AS parent_sku", "struct(id, price) AS parent")
    inherits_price = "parent IS NOT NULL AND price = 0"
    return lookup_join(variants, parents, "parent_sku").selectExpr(
        "* EXCEPT (parent, price)",
        "parent.id AS product_id",
        "parent IS NULL AS is_orphan",
        f"if({inherits_price}, parent.price, price) AS price",
        f"{inherits_price} AS price_inherited",
    )


def deduplicate_by_sku(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the last row's ``row_no`` and ``columns`` per run and non-blank SKU, adding the first row number and row count."""
    last_row = expr(f"max_by(struct(row_no, {', '.join(columns)}), row_no) AS last")
    # This is a sort-based aggregation, so the highest-cardinality column comes first.
    per_sku = df.filter("sku != ''").groupBy("sku", "run_at")
    deduplicated = per_sku.agg(
        last_row, F.min("row_no").alias("first_row_no"), count("*").alias("copies")
    )
    return deduplicated.selectExpr("run_at", "sku", "last.*", "first_row_no", "copies")


def duplicate_skus(feed: DataFrame) -> DataFrame:
    """Return SKUs duplicated within a run and sheet, with the total delta dropped by keeping only the last row."""
    rows = (
        cast_to_table_types(_union_sheets(feed))
        .filter("sku != ''")
        .fillna({"delta": 0})
    )
    per_sku = rows.groupBy("run_at", "sheet", "sku").agg(
        expr("count(*) AS copies"),
        expr("count(*) - 1 AS surplus"),
        expr("min(row_no) AS first_row_no"),
        expr("max(row_no) AS last_row_no"),
        expr("sum(delta) - max_by(delta, row_no) AS dropped_delta"),
    )
    return per_sku.filter("copies > 1")


def find_negative_adjustments(feed: DataFrame) -> DataFrame:
    """Return variant rows with a negative stock delta, including the original cell text."""
    reductions = cast_to_table_types(
        variant_rows(feed).filter("startswith(delta_cell, '-') AND delta < 0")
    )
    return reductions.selectExpr(
        "run_at", "row_no", "sku", "delta_cell AS cell", "delta"
    )


def find_suppressed_adjustments(feed: DataFrame) -> DataFrame:
    """Return product rows whose delta is ignored because their stock is derived from their variants."""
    parent_adjustments = lookup_join(
        product_rows(feed).filter("delta != 0"),
        count_parent_references(feed),
        ["sku", "run_at"],
        "inner",
    )
    return cast_to_table_types(parent_adjustments).selectExpr(
        "run_at", "row_no", "sku", "delta AS ignored_delta", "variant_rows"
    )


def find_row_violations(feed: DataFrame) -> DataFrame:
    """Return one row for each rule that a feed row would violate if inserted on its own."""
    rule_checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in ROW_RULES.items()
    )
    rows = _union_sheets(feed).withColumnRenamed("delta", "stock")
    return rows.selectExpr(
        *ROW_KEY, f"explode(array({rule_checks})) AS rule", "sku"
    ).filter("rule IS NOT NULL")


def find_catalog_drift(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each SKU's latest product row with the stored product, ignoring stock."""
    fields = ("name", "ready_for_sale", "short_desc", "price")
    fields_struct = f"struct({', '.join(fields)})"
    per_sku = cast_to_table_types(product_rows(feed)).filter("sku != ''").groupBy("sku")
    feed_values = per_sku.agg(
        expr(f"max_by({fields_struct}, struct(run_at, row_no)) AS listed")
    )
    stored_values = products.fillna({"short_desc": ""}).selectExpr(
        "sku", f"{fields_struct} AS stored"
    )
    field_diffs = ", ".join(
        f"if(listed.{field} <=> stored.{field}, NULL, '{field}')" for field in fields
    )
    return feed_values.join(stored_values, "sku", "full").selectExpr(
        "sku",
        """CASE WHEN stored IS NULL THEN 'feed_only' WHEN listed IS NULL THEN 'catalog_only'
            WHEN listed = stored THEN 'same' ELSE 'changed' END AS status""",
        f"if(status = 'changed', concat_ws(',', {field_diffs}), '') AS changed_fields",
        "stored.price AS stored_price",
        "listed.price AS feed_price",
    )


def apply_row_patches(df: DataFrame) -> DataFrame:
    """Apply each feed row's ``patches``, a map from column letter to text, to its cells."""
    cell_count = (
        "greatest(size(cells), ascii(array_max(map_keys(patches))) - ascii('A') + 1)"
    )
    patch_value = "if(index < 26, patches[chr(ascii('A') + index)], NULL)"
    patched_cells = f"""transform(sequence(0, {cell_count} - 1),
        index -> coalesce({patch_value}, if(index < size(cells), cells[index], '')))"""
    return df.selectExpr(
        *ROW_KEY, f"if(size(patches) > 0, {patched_cells}, cells) AS cells"
    )


def apply_cell_patches(feed: DataFrame, *patch_sets: DataFrame) -> DataFrame:
    """Apply ``(run_at, sheet, row_no, letter, value)`` patches to a feed. Later sets override earlier ones."""
    ranked_patches = union_all(
        patch_set.withColumn("rank", lit(rank))
        for rank, patch_set in enumerate(patch_sets)
    )
    latest_patches = ranked_patches.groupBy(*CELL_KEY).agg(
        max_by("value", "rank").alias("value")
    )
    patch_map = expr("map_from_entries(collect_list(struct(letter, value))) AS patches")
    row_patches = latest_patches.groupBy(*CELL_KEY[:-1]).agg(patch_map)
    return apply_row_patches(
        feed.join(row_patches.hint("shuffle_hash"), list(ROW_KEY), "left")
    )


def _parse_sheet(
    feed: DataFrame, sheet: str, column_letters: dict[str, str]
) -> DataFrame:
    text_columns = {
        field: cell_text(letter)
        for field, letter in column_letters.items()
        if field != "stock"
    }
    numeric_columns = {
        "delta_cell": col("delta"),
        "delta": parse_leading_integer("delta"),
        "price": parse_leading_price("price"),
    }
    return (
        feed.filter(f"sheet = '{sheet}'")
        .withColumns(text_columns)
        .withColumns(numeric_columns)
    )


def _union_sheets(feed: DataFrame) -> DataFrame:
    columns = (*ROW_KEY, "sku", "name", "delta", "price")
    return (
        product_rows(feed)
        .selectExpr(*columns)
        .unionByName(variant_rows(feed).selectExpr(*columns))
    )
