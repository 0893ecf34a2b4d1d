"""Best sellers, order totals and sales reports.

Order lines are the largest table and can be heavily skewed by product, so they are aggregated
before being joined to any table keyed by product.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    min_by,
    months_between,
    trunc,
    xxhash64,
)

from stockloom.functions.instants import utc_day, utc_month
from stockloom.functions.text import normalize_email
from stockloom.operators.catalog import (
    CARD_COLUMNS,
    OWNER_KEY,
    Catalog,
    get_top_cards,
    union_image_owners,
    filter_sellable,
)
from stockloom.operators.cooccurrence import top_cooccurring_items
from stockloom.operators.joins import lookup_join, semi_join, anti_join
from stockloom.operators.ordering import number_rows, top_n_per_group
from stockloom.runtime import materialize
from stockloom.schema import GRAND_TOTAL, LINE_TOTAL, PRODUCT, VARIANT

# The order statuses that count as a sale.
SOLD_STATUSES = ("paid", "processing", "shipped", "delivered")

WINDOW_DAYS = 30
DEFAULT_TOP_N = 6

_TOTAL_TYPE = "decimal(30,2)"


def filter_sold_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as sales, regardless of date."""
    return orders.filter(col("status").isin(*SOLD_STATUSES))


def filter_dated_sales(orders: DataFrame) -> DataFrame:
    """Return sold orders with a non-null ``created_at``."""
    return filter_sold_orders(orders).filter("created_at IS NOT NULL")


def filter_recent_sales(
    orders: DataFrame, as_of: datetime, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return sold orders created since ``days`` before ``as_of``, including any dated after ``as_of``."""
    return filter_sold_orders(orders).filter(
        col("created_at") >= as_of - timedelta(days=days)
    )


def get_order_lines(
    items: DataFrame, orders: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the lines of the given orders, enriched with ``order_columns``."""
    return lookup_join(
        items,
        orders.select(col("id").alias("order_id"), *order_columns),
        "order_id",
        "inner",
    )


def units_sold(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum the quantity per key."""
    return lines.groupBy(*keys).agg(F.sum("quantity").alias("units_sold"))


def daily_units(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate units sold and line counts per UTC day and product."""
    lines = get_order_lines(
        items, filter_dated_sales(orders), utc_day("created_at").alias("day")
    )
    per_day = lines.groupBy("day", "product_id")
    return per_day.agg(
        F.sum("quantity").alias("units_sold"), count("*").alias("line_count")
    )


def with_recent_units(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return sellable products with their recent ``units_sold``, summed across variants, and their ``tier``."""
    units = units_sold(
        get_order_lines(items, filter_recent_sales(orders, as_of, days)), "product_id"
    )
    joined = (
        filter_sellable(products)
        .join(units.toDF("id", "units_sold"), "id", "left")
        .fillna({"units_sold": 0})
    )
    return joined.withColumn("tier", expr("if(units_sold > 0, 1, 2)"))


def best_seller_order() -> list[Column | str]:
    """Return the sort order: products with sales by units descending, then the rest newest first, with ties by id."""
    return [
        "tier",
        expr("if(tier = 1, units_sold, unix_micros(created_at))").desc(),
        "id",
    ]


def get_best_seller_cards(
    catalog: Catalog,
    items: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return product cards for the best sellers. Variants and images are looked up only for the ``top_n`` products."""
    candidates = with_recent_units(catalog.products, items, orders, as_of, days)
    ranking = candidates.orderBy(*best_seller_order()).select("id", "units_sold")
    return get_top_cards(catalog, ranking, top_n).selectExpr(
        "int(place) AS position", *CARD_COLUMNS, "units_sold"
    )


def rank_products_by_sales(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return every sellable product's ``position`` in the best-seller ranking."""
    candidates = with_recent_units(products, items, orders, as_of, days)
    ranking_input = candidates.select("id", "sku", "created_at", "units_sold", "tier")
    ranked = number_rows(ranking_input, best_seller_order(), "position")
    return ranked.selectExpr(
        "id AS product_id", "sku", "units_sold", "tier", "position"
    )


def get_best_sellers_by_category(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the best sellers in each category. Uncategorized products are grouped under ``''``."""
    candidates = with_recent_units(products, items, orders, as_of, days).fillna(
        {"category": ""}
    )
    best_sellers = top_n_per_group(candidates, ["category"], best_seller_order(), top_n)
    return best_sellers.selectExpr(
        "category", "int(position)", "id AS product_id", "sku", "units_sold"
    )


def compute_best_seller_history(
    products: DataFrame,
    daily_sales: DataFrame,
    days: int = WINDOW_DAYS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute the best sellers over a rolling window for each day in a ``daily_units`` table.

    A product's rolling total changes only when a sale enters or leaves the window, so it is constant
    over date intervals. Only the ``top_n`` products sharing an interval can rank, so the number
    of rows exploded into days does not grow with the catalog.
    """
    sellable_sales = semi_join(
        daily_sales, filter_sellable(products).selectExpr("id AS product_id")
    )
    deltas_expr = f"stack(2, day, units_sold, date_add(day, {days}), -units_sold) AS (since, change)"
    product_window = Window.partitionBy("product_id").orderBy("since")
    intervals = sellable_sales.selectExpr("product_id", deltas_expr).withColumns(
        {
            "units_sold": F.sum("change").over(product_window),
            "until": lead("since").over(product_window),
        }
    )
    order_by = [desc("units_sold"), "product_id"]
    candidates = top_n_per_group(
        intervals.filter("units_sold > 0 AND until > since"),
        ["since", "until"],
        order_by,
        top_n,
    )
    totals = candidates.withColumn(
        "day", expr("explode(sequence(since, date_sub(until, 1)))")
    )
    best_sellers = top_n_per_group(
        semi_join(totals, daily_sales.select("day").distinct()),
        ["day"],
        order_by,
        top_n,
    )
    return best_sellers.selectExpr("day", "int(position)", "product_id", "units_sold")


def compute_stock_cover(
    products: DataFrame,
    variants: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute days of stock cover for each sellable variant, or product without variants."""
    sellable = filter_sellable(products)
    inventory = union_image_owners(
        anti_join(sellable, variants.selectExpr("product_id AS id").distinct()),
        semi_join(variants, sellable.selectExpr("id AS product_id")),
        "sku",
        "stock_count",
    )
    unpivot_expr = f"stack(2, '{PRODUCT}', product_id, '{VARIANT}', variant_id) AS (entity_type, entity_id)"
    lines = get_order_lines(items, filter_recent_sales(orders, as_of, days)).selectExpr(
        unpivot_expr, "quantity"
    )
    joined = inventory.join(
        units_sold(lines, *OWNER_KEY), list(OWNER_KEY), "left"
    ).fillna({"units_sold": 0})
    return joined.withColumn(
        "days_of_cover",
        expr(f"if(units_sold > 0, {days}D * stock_count / units_sold, NULL)"),
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's ``category``, defaulting to ``''`` if the product is uncategorized or missing."""
    categories = products.filter("category IS NOT NULL").selectExpr(
        "id AS product_id", "category"
    )
    return lookup_join(lines, categories, "product_id").fillna({"category": ""})


def compute_revenue_rollup(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate orders, units and line revenue by currency, month and category, with month and currency subtotals.

    Grouping sets pre-aggregate sold lines by (order, category) and by order in one pass, so no level
    needs its own distinct count of orders.
    """
    month = coalesce(utc_month("created_at"), lit("")).alias("month")
    lines = with_category(
        get_order_lines(items, filter_sold_orders(orders), "currency", month), products
    )
    order_keys = ["order_id", "currency", "month"]
    order_totals = lines.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg(
        F.sum("quantity").alias("units"), expr(f"sum({LINE_TOTAL.formula}) AS revenue")
    )
    levels = expr(
        "explode(if(category IS NULL, array('month', 'currency'), array('category')))"
    )
    keys = expr("if(level = 'currency', '', month) AS month"), expr(
        "coalesce(category, '') AS category"
    )
    per_level = order_totals.withColumn("level", levels).groupBy(
        "level", "currency", *keys
    )
    return per_level.agg(
        count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(_TOTAL_TYPE).alias("revenue"),
    )


def find_bought_together(
    products: DataFrame, items: DataFrame, orders: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """For each sellable product, return the sellable products that most often appear in the same order."""
    sellable_items = semi_join(
        items, filter_sellable(products).selectExpr("id AS product_id")
    )
    top_pairs = top_cooccurring_items(
        get_order_lines(sellable_items, filter_sold_orders(orders)).select(
            "order_id", "product_id"
        ),
        top_n,
    )
    return top_pairs.selectExpr(
        "item AS product_id",
        "int(position)",
        "partner AS partner_id",
        "together AS orders_together",
        "together / baskets AS share",
    )


def with_line_totals(items: DataFrame) -> DataFrame:
    """Add the derived ``line_total`` to each order line. The value is null on overflow."""
    return items.withColumn(
        "line_total", expr(LINE_TOTAL.formula).try_cast(LINE_TOTAL.type)
    )


def compute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's ``grand_total`` and the difference between its subtotal and the sum of its lines."""
    per_order = items.groupBy("order_id").agg(
        count("*").alias("lines"), expr(f"sum({LINE_TOTAL.formula}) AS amount")
    )
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(per_order, "order_id", "left")
        .selectExpr(
            "order_id",
            "currency",
            f"try_cast({GRAND_TOTAL.formula} AS {GRAND_TOTAL.type}) AS grand_total",
            "coalesce(lines, 0) AS line_count",
            f"CAST(coalesce(amount, 0) AS {_TOTAL_TYPE}) AS lines_total",
            f"CAST(subtotal - coalesce(amount, 0) AS {_TOTAL_TYPE}) AS subtotal_gap",
        )
    )


def summarize_user_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize purchases for each non-deleted user. Orders have no user id, so the join key is the email."""
    per_buyer = filter_sold_orders(orders).groupBy(
        normalize_email("email").alias("buyer")
    )
    purchases = per_buyer.agg(
        count("*").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        expr(f"sum({GRAND_TOTAL.formula}) FILTER (WHERE currency = 'TWD') AS spent"),
    )
    accounts = users.filter("deleted_at IS NULL").select(
        "id", normalize_email("email").alias("buyer")
    )
    return lookup_join(accounts, purchases, "buyer").selectExpr(
        "id AS user_id",
        "coalesce(orders, 0) AS order_count",
        "first_order_at",
        "last_order_at",
        f"CAST(coalesce(spent, 0) AS {_TOTAL_TYPE}) AS spent_twd",
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by the month of first purchase.

    Orders are pre-aggregated by buyer and month, so both windows hold one row per month regardless of order volume.
    """
    grouped = filter_dated_sales(orders).groupBy(
        normalize_email("email").alias("buyer"), utc_month("created_at").alias("month")
    )
    buyer_months = grouped.agg(
        count("*").alias("orders"),
        F.min(trunc(utc_day("created_at"), "month")).alias("first_day"),
    )
    buyer_window = Window.partitionBy("buyer")
    months_since = months_between(
        "first_day", F.min("first_day").over(buyer_window)
    ).cast("int")
    with_cohort = buyer_months.withColumns(
        {
            "cohort": min_by("month", "first_day").over(buyer_window),
            "months_since": months_since,
        }
    )
    cohort_months = with_cohort.groupBy("cohort", "month", "months_since").agg(
        count("*").alias("active_buyers"), F.sum("orders").alias("order_count")
    )
    with_cohort_size = cohort_months.withColumn(
        "cohort_buyers", F.max("active_buyers").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.selectExpr(
        "cohort",
        "month",
        "months_since",
        "cohort_buyers",
        "active_buyers",
        "order_count",
        "active_buyers / cohort_buyers AS retention",
    )


def approx_best_sellers(
    items: DataFrame, orders: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of all-time units sold.

    Map-side partial aggregation by product is faster than a sketch, so the estimates are exact.
    """
    units = units_sold(
        get_order_lines(items.filter("quantity > 0"), filter_sold_orders(orders)),
        "product_id",
    )
    product_units = materialize(units.toDF("product_id", "estimated_units"))
    with_total = product_units.withColumn(
        "total_units", product_units.select(F.sum("estimated_units")).scalar()
    )
    return with_total.filter(f"estimated_units >= total_units * {min_share}BD")


def approx_distinct_buyers(
    products: DataFrame, items: DataFrame, orders: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct buyers per category and month, plus an ``'all'`` row that unions the monthly HLL sketches.

    The default sketch size has a standard error of 0.8%.
    """
    month = utc_month("created_at").alias("month")
    buyer_hash = xxhash64(normalize_email("email")).alias("buyer")
    lines = with_category(
        get_order_lines(items, filter_dated_sales(orders), month, buyer_hash), products
    )
    monthly = lines.groupBy("category", "month").agg(
        count("*").alias("lines"), hll_sketch_agg("buyer", sketch_bits).alias("sketch")
    )
    per_period = monthly.withColumn(
        "month", expr("explode(array(month, 'all'))")
    ).groupBy("category", "month")
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return per_period.agg(
        F.sum("lines").alias("line_count"), buyer_count.alias("buyers")
    )


def approx_order_value_quantiles(
    orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 order value per currency and month, with a relative rank error of ``1 / accuracy``."""
    order_value = f"CAST({GRAND_TOTAL.formula} AS decimal(14,2))"
    per_month = filter_dated_sales(orders).groupBy(
        "currency", utc_month("created_at").alias("month")
    )
    summary = per_month.agg(
        count("*").alias("order_count"),
        expr(
            f"percentile_approx({order_value}, array(0.5, 0.9, 0.99), {accuracy}) AS marks"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99"
    )
