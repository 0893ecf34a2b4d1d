"""Inventory sync: validate the sheet rows of one or more runs and merge them into products and variants.

Runs depend on each other, because a row is rejected if its delta makes the stock left by earlier
runs negative. They do not need one pass each, however, since the dependencies are acyclic:

1. A new product has no stock, so its own rows determine which run inserts it.
2. That determines which variant rows have a parent, so each variant's stock can be folded over the runs.
3. That gives the roll-ups, so each product's stock and price can be folded over the runs.
4. That gives the prices that variants inherit.

The result is one *merge decision* per run and SKU. The merged tables are derived from these decisions, as is
the *ledger*, which records the outcome of every sheet row. Rows are deduplicated to one per run and SKU
before the fold, and a long feed is evaluated in passes of a bounded number of runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    lit,
    map_filter,
    sort_array,
    struct,
    unix_micros,
    when,
)

from stockloom.functions.instants import from_micros
from stockloom.functions.numbers import format_decimal
from stockloom.operators import feeds
from stockloom.operators.feeds import (
    PRODUCT_COLUMN_LETTERS,
    ROW_KEY,
    ROW_RULES,
    SHEETS,
    VARIANT_COLUMN_LETTERS,
)
from stockloom.operators.joins import lookup_join, union_all
from stockloom.operators.keys import (
    PRODUCT_ID_LENGTH,
    assign_ids,
    assign_public_ids,
    get_max_id,
)
from stockloom.operators.merge import upsert_rows, with_defaults
from stockloom.operators.ordering import build_ordered_groups, top_n_per_group
from stockloom.operators.slugs import generate_unique_slugs
from stockloom.runtime import materialize
from stockloom.schema import PRICE, PRODUCTS, Table

IS_MERGED = "outcome IN ('inserted', 'updated')"
IS_QUARANTINED = "outcome NOT IN ('inserted', 'updated', 'superseded')"

# Fields tracked by the change feed, in the order they are reported.
TRACKED_FIELDS = (
    "name",
    "price",
    "product_id",
    "ready_for_sale",
    "short_desc",
    "slug",
    "stock_count",
)

# Number of runs a report evaluates per pass, which bounds the state held per SKU.
RUNS_PER_REPORT_PASS = 256

_SKU_RUN_KEY = ["sku", "run_at"]
_IS_INSERTED = "outcome <=> 'inserted'"

# Rejection reasons that do not depend on the current stock.
_REJECTION_REASON_SQL = """CASE
    WHEN {sku_length} OR {name_length} THEN 'too_long'
    WHEN {price_negative} OR {price_overflow} THEN 'bad_price'
END""".format(**ROW_RULES)
_VALID_STOCK_RANGE = f"BETWEEN 0 AND {2**31 - 1}"


class MergeDecisions(NamedTuple):
    """Merge decisions per run and SKU, plus the variant sheet's rows flagged with ``is_orphan``.

    A decision holds the deduplicated row's fields, its ``outcome``, ``stock_before``, and the resulting
    ``stock_count`` and ``price``, which are null if the row is rejected. A product decision also holds the
    ``rolled_up`` stock, and has a null outcome if the roll-up is the only change.
    """

    products: DataFrame
    variants: DataFrame
    variant_rows: DataFrame


def list_run_times(feed: DataFrame) -> list[datetime]:
    """Collect the feed's run times, oldest first. Their number depends on the schedule, not on sheet size."""
    runs = feed.select(unix_micros("run_at")).distinct().collect()
    return sorted(from_micros(run) for (run,) in runs)


def get_listed_products(feed: DataFrame) -> DataFrame:
    """Deduplicate product rows per run and SKU. A parent's delta is 0, as its stock is rolled up from its variants."""
    rows = feeds.product_rows(feed)
    deduplicated = feeds.deduplicate_by_sku(
        rows, "name", "ready_for_sale", "short_desc", "price", "delta"
    )
    flagged = deduplicated.join(
        feeds.count_parent_references(feed), _SKU_RUN_KEY, "left"
    )
    return flagged.withColumn("delta", expr("if(variant_rows IS NULL, delta, 0)")).drop(
        "variant_rows"
    )


def compute_merge_decisions(
    listed_products: DataFrame,
    variant_rows: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    roll_up_all_variants: bool = False,
) -> MergeDecisions:
    """Evaluate ``get_listed_products`` output and typed variant rows against the stored tables' narrow columns.

    A parent's stock becomes the total of the variants merged under it in the run. With
    ``roll_up_all_variants``, which supports only one run at a time, unlisted variants are included too.
    """
    variant_rows = _flag_orphans(variant_rows, listed_products, products)
    deduplicated = feeds.deduplicate_by_sku(
        variant_rows.filter("NOT is_orphan"), "parent_sku", "name", "price", "delta"
    )
    variant_decisions = materialize(
        _fold_runs(deduplicated.selectExpr("*", "int(NULL) AS rolled_up"), variants)
    )
    stock = variant_decisions.filter(IS_MERGED).select(
        "run_at", "sku", "parent_sku", "stock_count"
    )
    if roll_up_all_variants:
        stock = _with_unlisted_variants(stock, products, variants)
    total = expr("try_cast(sum(stock_count) AS int) AS rolled_up")
    totals = stock.groupBy(expr("parent_sku AS sku"), "run_at").agg(total)
    product_decisions = materialize(
        _fold_runs(listed_products.join(totals, _SKU_RUN_KEY, "full"), products)
    )
    return MergeDecisions(
        product_decisions,
        _with_inherited_prices(variant_decisions, product_decisions),
        variant_rows,
    )


def build_ledger(feed: DataFrame, decisions: MergeDecisions) -> DataFrame:
    """Return each sheet row's outcome and the cell ``patches`` that write its SKU's new values and reset its delta."""
    reset_delta = expr(f"if({IS_MERGED}, 0, NULL)")
    product_patches = _build_patch_map(
        PRODUCT_COLUMN_LETTERS,
        delta=reset_delta,
        stock=coalesce("rolled_up", "stock_count"),
    )
    price = format_decimal(col("price"))
    variant_patches = _build_patch_map(
        VARIANT_COLUMN_LETTERS, delta=reset_delta, stock=col("stock_count"), price=price
    )
    product_rows = feeds.product_rows(feed).withColumn("is_orphan", lit(False))
    return _attach_decisions(
        product_rows, decisions.products, product_patches
    ).unionByName(
        _attach_decisions(decisions.variant_rows, decisions.variants, variant_patches)
    )


def evaluate_feed(
    feed: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    runs_per_pass: int = RUNS_PER_REPORT_PASS,
) -> MergeDecisions:
    """Compute merge decisions for both sheets of every run, carrying stock and prices forward between passes."""
    chunks = [
        feed.filter(col("run_at").between(runs[0], runs[-1]))
        for runs in batched(list_run_times(feed), runs_per_pass)
    ]
    results = []
    for chunk in chunks or [feed]:
        if results:
            products = _carry_forward_state(products, results[-1].products)
            variants = _carry_forward_state(variants, results[-1].variants)
        results.append(
            compute_merge_decisions(
                materialize(get_listed_products(chunk)),
                feeds.variant_rows(chunk),
                products,
                variants,
            )
        )
    return MergeDecisions(*map(union_all, zip(*results)))


def preview_sync(
    feed: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the ledger for a dry-run sync of both sheets, without building any table."""
    return build_ledger(feed, evaluate_feed(feed, products, variants))


def extract_cell_patches(ledger: DataFrame) -> DataFrame:
    """Return one row per cell that the sync writes."""
    return ledger.selectExpr(*ROW_KEY, "explode(patches) AS (letter, value)")


def build_change_log(ledger: DataFrame) -> DataFrame:
    """Return each feed row's outcome, with the stock before and after if it was merged."""
    return ledger.selectExpr(*ROW_KEY, "sku", "outcome", "stock_before", "stock_after")


def get_quarantined_rows(ledger: DataFrame) -> DataFrame:
    """Return the rejected feed rows with their ``reason`` and cells."""
    return ledger.filter(IS_QUARANTINED).selectExpr(
        *ROW_KEY, "outcome AS reason", "cells"
    )


def build_late_ledger(feed: DataFrame) -> DataFrame:
    """Build the ledger for late-arriving rows, which change nothing because their sheet was already applied."""
    columns = (
        "sku",
        "'late' AS outcome",
        "int(NULL) AS stock_before",
        "int(NULL) AS stock_after",
        "cells",
    )
    return union_all(
        parse_rows(feed).selectExpr(*ROW_KEY, *columns)
        for parse_rows in (feeds.product_rows, feeds.variant_rows)
    )


def count_run_outcomes(
    ledger: DataFrame, runs: DataFrame, sheets: tuple[str, ...] = SHEETS
) -> DataFrame:
    """Aggregate the ledger for each ``run_at`` in ``runs`` and each sheet, with zeros for an empty sheet."""
    expected = runs.select("run_at", explode(lit(list(sheets))).alias("sheet"))
    return (
        ledger.unionByName(expected, allowMissingColumns=True)
        .groupBy("run_at", "sheet")
        .agg(
            expr("count(row_no) AS rows_read"),
            expr("count_if(outcome = 'inserted') AS inserted"),
            expr("count_if(outcome = 'updated') AS updated"),
            expr(f"count_if({IS_MERGED}) AS total"),
            expr("count_if(outcome = 'orphan') AS skipped"),
            expr("count_if(outcome = 'superseded') AS superseded"),
            expr(f"count_if({IS_QUARANTINED} AND outcome != 'orphan') AS rejected"),
            expr("coalesce(sum(bigint(stock_after) - stock_before), 0) AS net_delta"),
            expr("count_if(copies > 1) AS duplicate_skus"),
        )
    )


def generate_run_slugs(
    listed_products: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Generate ``(run_at, first_row_no, slug)`` for each run's listed products, in order of first appearance.

    Slugs are unique within the run or, if ``batch_size`` is set, only within each batch of that many SKUs.
    """
    names = listed_products.select("run_at", "first_row_no", "name")
    scope = ["run_at"]
    if batch_size:
        numbered = (
            build_ordered_groups(names, scope, ["first_row_no"])
            .numbered("place")
            .result()
        )
        names = numbered.withColumn("batch", expr(f"(place - 1) DIV {batch_size}"))
        scope = [*scope, "batch"]
    return generate_unique_slugs(names, "first_row_no", scope).select(
        "run_at", "first_row_no", "slug"
    )


def generate_new_keys(
    decisions: DataFrame, stored: DataFrame, id_length: int, last_id: int
) -> DataFrame:
    """Generate ``(sku, id, uuid)`` for the inserted SKUs, numbered after ``last_id`` in order of first appearance."""
    inserted = decisions.filter(_IS_INSERTED).select("run_at", "first_row_no", "sku")
    return _assign_keys(inserted, stored, id_length, last_id).select(
        "sku", "id", "uuid"
    )


def build_product_changes(
    decisions: DataFrame, slugs: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the column values that each run sets on each product. A null keeps the stored value."""
    changed = decisions.filter(f"{IS_MERGED} OR rolled_up IS NOT NULL").join(
        keys, "sku", "left"
    )
    return lookup_join(
        changed, slugs.hint("shuffle_hash"), ["first_row_no", "run_at"]
    ).selectExpr(
        "run_at",
        "outcome",
        "sku",
        "id",
        "uuid",
        "price",
        *(
            f"if({IS_MERGED}, {name}, NULL) AS {name}"
            for name in ("name", "ready_for_sale", "short_desc", "slug")
        ),
        "coalesce(rolled_up, stock_count) AS stock_count",
    )


def build_variant_changes(
    decisions: DataFrame, parents: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the values that each run sets on each variant. ``parents`` has the ``sku`` and ``id`` of all products."""
    changed = decisions.filter(IS_MERGED).join(keys, "sku", "left")
    with_product_id = lookup_join(
        changed,
        parents.selectExpr("sku AS parent_sku", "id AS product_id"),
        "parent_sku",
    )
    return with_product_id.select(
        "run_at",
        "outcome",
        "sku",
        "id",
        "uuid",
        "product_id",
        "name",
        "price",
        "stock_count",
    )


def drop_noop_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep only the changes that insert a row, or modify a value that is stored or was set by an earlier run."""
    value_columns = _get_value_columns(changes)
    prior_runs_window = "OVER (PARTITION BY sku ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    changed_template = f"{{0}} IS NOT NULL AND NOT {{0}} <=> coalesce(last({{0}}, true) {prior_runs_window}, stored.{{0}})"
    joined = changes.join(
        stored.select("sku", struct(*value_columns).alias("stored")), "sku", "left"
    )
    flagged = joined.withColumn(
        "alters", expr(" OR ".join(map(changed_template.format, value_columns)))
    )
    return flagged.filter("alters").select(*changes.columns)


def build_row_history(
    stored: DataFrame,
    table: Table,
    changes: DataFrame,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the stored and inserted rows, each with its insertion run (``since``) and its ordered ``updates``.

    This is the only join of the wide table, regardless of the number of runs. ``repartition`` shuffles rows by a
    ``part`` derived from their SKU. Both sides are co-partitioned, so the result can be written without another shuffle.
    """
    inserted = with_defaults(
        changes.filter(_IS_INSERTED), table, col("run_at")
    ).withColumn("since", col("created_at"))
    values_sql = ", ".join(_get_value_columns(changes))
    updated = repartition(changes.filter(f"NOT {_IS_INSERTED}"))
    updates = _collect_in_run_order(
        updated,
        ["sku", "part"],
        f"struct(run_at AS updated_at, {values_sql})",
        "updates",
    )
    rows = repartition(stored.unionByName(inserted, allowMissingColumns=True))
    return rows.join(updates, ["sku", "part"], "left").drop("part")


def snapshot_as_of(history: DataFrame, table: Table, run_at: datetime) -> DataFrame:
    """Rebuild the table as of a run in ``history``. Stored rows keep their id and uuid, even if null."""
    existing = history.filter(col("since").isNull() | (col("since") <= run_at))
    history_as_of = existing.withColumn(
        "updates", F.filter("updates", lambda update: update["updated_at"] <= run_at)
    )
    updated_columns = history.schema["updates"].dataType.elementType.names
    # Searching the array is slow, and only needed when the last of several updates leaves a value unchanged.
    last_non_null_template = (
        "if(size(updates) > 1, try_element_at(array_compact(updates.{0}), -1), NULL)"
    )
    latest_template = f"coalesce(try_element_at(updates, -1).{{0}}, {last_non_null_template}, {{0}}) AS {{0}}"
    return history_as_of.selectExpr(
        *(
            latest_template.format(column) if column in updated_columns else column
            for column in table.columns
        )
    )


def get_touched_skus(decisions: DataFrame) -> DataFrame:
    """Return ``(run_at, sku)`` for the rows that each run inserts, updates or rolls up, even if no value changes."""
    return decisions.filter(f"{IS_MERGED} OR rolled_up IS NOT NULL").select(
        "run_at", "sku"
    )


def diff_touched_rows(
    touched_skus: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare one run's SKUs from ``get_touched_skus`` across two versions of their table.

    ``changed_fields`` lists the ``TRACKED_FIELDS`` that differ, treating null and the empty string as different.
    An inserted row has no changed fields and no old values.
    """
    fields = [field for field in TRACKED_FIELDS if field in after.columns]
    struct_sql = f"struct({', '.join(fields)})"
    changed_fields_sql = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, '{field}')" for field in fields
    )
    written = touched_skus.join(after.selectExpr("sku", f"{struct_sql} AS new"), "sku")
    return written.join(
        before.selectExpr("sku", f"{struct_sql} AS old"), "sku", "left"
    ).selectExpr(
        *touched_skus.columns,
        "if(old IS NULL, 'inserted', 'updated') AS action",
        f"if(old IS NULL, '', concat_ws(',', {changed_fields_sql})) AS changed_fields",
        "old.price AS old_price",
        "new.price AS new_price",
        "old.stock_count AS old_stock",
        "new.stock_count AS new_stock",
    )


def get_first_insertions(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products that a feed inserts, with their initial values and no slug."""
    inserted = materialize(
        top_n_per_group(
            _filter_insertable(get_listed_products(feed), products),
            ["sku"],
            ["run_at"],
            1,
        )
    )
    keyed = _assign_keys(
        inserted, products, PRODUCT_ID_LENGTH, get_max_id(products.select("id"))
    )
    return with_defaults(
        keyed.withColumnRenamed("delta", "stock_count"), PRODUCTS, col("run_at")
    )


def find_stock_drift(
    products: DataFrame, variants: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the parents whose stock differs from the total of their variants, with the corrected values."""
    totals = variants.groupBy("product_id").agg(
        count("*").alias("variant_count"), F.sum("stock_count").alias("variant_stock")
    )
    parents = products.selectExpr(
        "id AS product_id", "sku", "stock_count AS old_stock", "updated_at"
    )
    total = col("variant_stock").try_cast("int")
    return (
        parents.join(totals, "product_id")
        .filter("old_stock != variant_stock")
        .select(
            "product_id",
            "sku",
            "variant_count",
            "old_stock",
            "variant_stock",
            coalesce(total, "old_stock").alias("new_stock"),
            when(total.isNull(), col("updated_at"))
            .otherwise(as_of)
            .alias("updated_at"),
        )
    )


def _get_value_columns(changes: DataFrame) -> list[str]:
    return changes.drop("run_at", "outcome", "sku", "id", "uuid").columns


def _filter_insertable(listed_products: DataFrame, products: DataFrame) -> DataFrame:
    """Return the valid rows with a new SKU, ignoring whether an earlier run in the feed inserts it."""
    return listed_products.filter(
        f"{_REJECTION_REASON_SQL} IS NULL AND delta {_VALID_STOCK_RANGE}"
    ).join(products, "sku", "left_anti")


def _flag_orphans(
    variant_rows: DataFrame, listed_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``is_orphan``: the row's parent is neither stored nor created by this run or an earlier one.

    Most parents are already stored exactly once. Only the exceptions are materialized and joined, so as long as
    there are few of them, the rows are not shuffled by parent.
    """
    stored = products.selectExpr("sku", "CAST(NULL AS timestamp) AS run_at")
    created = (
        _filter_insertable(listed_products, products)
        .groupBy("sku")
        .agg(F.min("run_at").alias("run_at"))
    )
    parents = stored.unionByName(created).selectExpr(
        "sku AS parent_sku", "true AS known", "run_at AS since"
    )
    referenced = (
        variant_rows.select("parent_sku").distinct().join(parents, "parent_sku", "left")
    )
    is_stored_once = expr(
        "known <=> true AND since IS NULL AND count(*) OVER (PARTITION BY parent_sku) = 1"
    )
    parents_to_check = (
        referenced.withColumn("usual", is_stored_once)
        .filter("NOT usual")
        .selectExpr("parent_sku", "struct(known, since) parent")
    )
    is_orphan = "parent IS NOT NULL AND (parent.known IS NULL OR coalesce(run_at < parent.since, false)) AS is_orphan"
    return lookup_join(
        variant_rows, materialize(parents_to_check), "parent_sku"
    ).selectExpr("* EXCEPT (parent)", is_orphan)


def _with_inherited_prices(
    variant_decisions: DataFrame, product_decisions: DataFrame
) -> DataFrame:
    """Replace a variant price of 0 with the parent's price in that run, without shuffling most of the decisions."""
    # A duplicate stored parent shows up as copies > 1. Its new variants must stay duplicated so ``generate_new_keys`` rejects them.
    needs_parent = expr("price <=> 0 OR copies > 1")
    parent_prices = product_decisions.selectExpr(
        "sku AS parent_sku", "run_at", "current_price AS parent_price"
    )
    priced = lookup_join(
        variant_decisions.filter(needs_parent), parent_prices, ["parent_sku", "run_at"]
    )
    priced = priced.withColumn(
        "price", expr("if(price = 0, parent_price, price)")
    ).drop("parent_price")
    return variant_decisions.filter(~needs_parent).unionByName(materialize(priced))


def _collect_in_run_order(
    rows: DataFrame, keys: list[str], entry_sql: str, output_column: str
) -> DataFrame:
    """Collect each key's entries into a sorted array. Entries are structs whose first field is the run time.

    A window sorts once and leaves the rows ordered for a join. Aggregating into so many short arrays would sort
    before the shuffle, after it and again for the join, and serialize each array in between.
    """
    run_window = Window.partitionBy(*keys).orderBy("run_at")
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = collect_list(expr(entry_sql)).over(unbounded_window)
    row_number = F.row_number().over(run_window)
    first_rows = rows.select(
        *keys, entries.alias(output_column), row_number.alias("turn")
    ).filter("turn = 1")
    return first_rows.select(*keys, sort_array(output_column).alias(output_column))


def _fold_runs(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Evaluate each SKU's rows in run order, against the running stock from earlier rows and their roll-ups."""
    fields = ", ".join(rows.drop(*_SKU_RUN_KEY).columns)
    per_sku = _collect_in_run_order(
        rows,
        ["sku"],
        f"struct(run_at, {fields}, {_REJECTION_REASON_SQL} AS fault)",
        "runs",
    )
    initial_state = stored.selectExpr(
        "sku", "bigint(stock_count) AS stored_stock", "price AS stored_price"
    )
    current_stock = "element_at(stocks, -1)"
    candidate_stock = f"coalesce({current_stock}, 0) + run.delta"
    next_stock = f"coalesce(run.rolled_up, if(run.fault IS NULL AND {candidate_stock} {_VALID_STOCK_RANGE}, {candidate_stock}, {current_stock}))"
    stock_history = f"aggregate(runs, array(stored_stock), (stocks, run) -> array_append(stocks, {next_stock}))"
    folded = per_sku.join(initial_state, "sku", "left").selectExpr(
        "sku",
        "stored_price",
        f"inline(arrays_zip(runs, slice({stock_history}, 1, size(runs)))) AS (run, found)",
    )
    outcome = f"""CASE
        WHEN row_no IS NULL OR fault IS NOT NULL THEN fault
        WHEN coalesce(found, 0) + delta NOT {_VALID_STOCK_RANGE} THEN 'bad_stock'
        WHEN found IS NULL THEN 'inserted'
        ELSE 'updated' END"""
    decisions = (
        folded.select("sku", "run.*", "found", "stored_price")
        .withColumn("outcome", expr(outcome))
        .selectExpr(
            "* EXCEPT (fault, found, delta, price)",
            f"if({IS_MERGED}, int(coalesce(found, 0)), NULL) AS stock_before",
            f"if({IS_MERGED}, try_cast(coalesce(found, 0) + delta AS int), NULL) AS stock_count",
            f"if({IS_MERGED}, try_cast(price AS {PRICE}), NULL) AS price",
        )
    )
    current_price = expr(
        "coalesce(last(price, true) OVER (PARTITION BY sku ORDER BY run_at), stored_price)"
    )
    return decisions.withColumn("current_price", current_price).drop("stored_price")


def _carry_forward_state(stored: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return every SKU's stock and price after a pass."""
    state_sql = "struct(coalesce(rolled_up, stock_count) AS stock_count, current_price AS price)"
    changes_by_sku = decisions.filter(f"{IS_MERGED} OR rolled_up IS NOT NULL").groupBy(
        "sku"
    )
    latest = changes_by_sku.agg(expr(f"max_by({state_sql}, run_at) AS level")).select(
        "sku", "level.*"
    )
    return materialize(upsert_rows(stored.select(*latest.columns), latest, "sku"))


def _with_unlisted_variants(
    merged: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the stock of all variants under the current or previous parents of one run's merged variants."""
    parents = products.selectExpr("id AS product_id", "sku AS parent_sku")
    stored = lookup_join(variants, parents, "product_id", "inner").select(
        "sku", "parent_sku", "stock_count"
    )
    previous_parent_rows = stored.join(merged.select(*_SKU_RUN_KEY), "sku").withColumn(
        "stock_count", lit(0)
    )
    listed_stock = merged.unionByName(previous_parent_rows)
    affected_parents = listed_stock.select("run_at", "parent_sku").distinct()
    return listed_stock.unionByName(
        lookup_join(
            stored.join(merged, "sku", "left_anti"),
            affected_parents,
            "parent_sku",
            "inner",
        )
    )


def _assign_keys(
    inserted: DataFrame, stored: DataFrame, id_length: int, last_id: int
) -> DataFrame:
    numbered = assign_ids(inserted, ["run_at", "first_row_no"], last_id)
    return assign_public_ids(numbered, "sku", id_length, taken=stored.select("uuid"))


def _build_patch_map(column_letters: dict[str, str], **values: Column) -> Column:
    pairs = (
        (lit(column_letters[field]), value.cast("string"))
        for field, value in values.items()
    )
    return map_filter(
        create_map(*(item for pair in pairs for item in pair)),
        lambda _, text: text.isNotNull(),
    )


def _attach_decisions(
    rows: DataFrame, decisions: DataFrame, patches: Column
) -> DataFrame:
    """Attach the patches to every row of a SKU, and the decision only to the row kept by deduplication."""
    decision = expr(
        "struct(row_no, outcome, stock_before, stock_count, copies) AS verdict"
    )
    decision_lookup = decisions.select(
        *_SKU_RUN_KEY, decision, patches.alias("patches")
    )
    # A shuffle hash join built on the narrow side avoids sorting and spilling the wide rows with all their cells.
    joined = lookup_join(rows, decision_lookup.hint("shuffle_hash"), _SKU_RUN_KEY)
    return joined.withColumn(
        "own", expr("if(row_no = verdict.row_no, verdict, NULL)")
    ).selectExpr(
        *ROW_KEY,
        "sku",
        """CASE WHEN sku = '' THEN 'blank' WHEN is_orphan THEN 'orphan'
            ELSE coalesce(own.outcome, 'superseded') END AS outcome""",
        "own.stock_before",
        "own.stock_count AS stock_after",
        "own.copies",
        "cells",
        "patches",
    )
