"""Enforce relational constraints on file-based tables: check constraints, keys and delete rules.

All rules come from ``stockloom.schema``. Each is evaluated on only the columns it references, and
only the small set of violations is joined back, which avoids shuffling wide rows once per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stockloom.functions.json_shapes import is_json
from stockloom.operators.catalog import OWNER_KEY, union_image_owners
from stockloom.operators.joins import lookup_join, union_all
from stockloom.runtime import run_concurrently, materialize
from stockloom.schema import STORED_TABLES, Table

Tables = Mapping[str, DataFrame]

# Keys that the shop's code treats as unique although no constraint enforces it.
ASSUMED_UNIQUE_KEYS = {
    "products.slug": ("slug",),
    "product_variants.uuid": ("uuid",),
    "images.url": ("url",),
    "shop_orders.order_number": ("order_number",),
    "shop_users.identity": ("auth_provider", "auth_provider_id"),
    "image_entities.link": (*OWNER_KEY, "image_id"),
}


@dataclass(frozen=True)
class ValidationResult:
    """Valid (``sound``) and quarantined rows per table. Quarantined rows have an extra ``broken_rules`` column."""

    sound: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]


@dataclass(frozen=True)
class DeletionResult:
    """Remaining and deleted rows per affected table, plus ``(id, blocking_rows)`` per delete request."""

    requests: DataFrame
    remaining: dict[str, DataFrame]
    deleted: dict[str, DataFrame]


def build_column_rules(
    table: Table, columns: Sequence[str] | None = None
) -> dict[str, str]:
    """Build a SQL violation predicate for each rule on ``columns`` (default: all). A null result is not a violation."""
    rules = {}
    for field in (
        field for field in table.fields if columns is None or field.name in columns
    ):
        if field.required:
            rules[f"{field.name}_missing"] = f"{field.name} IS NULL"
        if field.max_length:
            rules[f"{field.name}_too_long"] = (
                f"length({field.name}) > {field.max_length}"
            )
        if field.minimum is not None:
            rules[f"{field.name}_too_low"] = f"{field.name} < {field.minimum}"
        if field.allowed:
            rules[f"{field.name}_unknown"] = (
                f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
            )
        if field.pattern:
            rules[f"{field.name}_malformed"] = (
                rf"{field.name} NOT RLIKE r'\A(?:{field.pattern})\z'"
            )
        if field.is_json:
            rules[f"{field.name}_not_json"] = (
                f"{field.name} IS NOT NULL AND NOT {is_json(field.name)}"
            )
    for derived_col in table.derived:
        cast_expr = f"try_cast({derived_col.formula} AS {derived_col.type})"
        rules[f"{derived_col.name}_overflows"] = (
            f"{cast_expr} IS NULL AND {derived_col.formula} IS NOT NULL"
        )
    return rules


def check_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``(id, rule)`` for each not-null, length, range, enum, pattern, JSON or overflow violation."""
    rule_checks = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in build_column_rules(table).items()
    )
    return rows.selectExpr("id", f"explode(array({rule_checks})) AS rule").filter(
        "rule IS NOT NULL"
    )


def find_duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their row count and min and max id. Keys containing nulls are ignored."""
    per_key = rows.dropna(subset=list(key_cols)).groupBy(*key_cols)
    key_stats = per_key.agg(
        expr("min(id) AS first_id"),
        expr("max(id) AS last_id"),
        expr("count(*) AS copies"),
    )
    return key_stats.filter("copies > 1")


def check_unique(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``(id, rule)`` for each row that shares a unique key with a row that has a lower id.

    Rows with the same id have no tiebreaker, so all of them violate ``id_repeated``.
    """
    violations = [
        find_duplicate_keys(rows, ["id"]).selectExpr("id", "'id_repeated' AS rule")
    ]
    for key in table.unique:
        duplicates = lookup_join(
            rows, find_duplicate_keys(rows, key), key, "inner"
        ).filter("id > first_id")
        violations.append(
            duplicates.selectExpr("id", f"'{'_'.join(key)}_repeated' AS rule")
        )
    return union_all(violations)


def find_dangling_rows(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no matching id in ``parents``."""
    return lookup_join(
        rows.filter(f"{column} IS NOT NULL"),
        parents.selectExpr(f"id AS {column}"),
        column,
        "left_anti",
    )


def validate(tables: Tables, trusted: Tables | None = None) -> ValidationResult:
    """Quarantine rows that violate a rule and, transitively, rows that reference a quarantined row.

    ``trusted`` tables can be referenced but are not validated. Foreign keys to tables in neither mapping are skipped.
    """
    result = ValidationResult({}, {})
    pending = [STORED_TABLES[name] for name in tables]
    while pending:
        pending_names = {table.name for table in pending}
        ready = [
            table
            for table in pending
            if not any(fk.parent in pending_names for fk in table.foreign_keys)
        ]
        parents = {**(trusted or {}), **result.sound}
        checks = (
            partial(_collect_violations, tables[table.name], table, parents)
            for table in ready
        )
        for table, violations in zip(
            ready, run_concurrently(tables[ready[0].name].sparkSession, *checks)
        ):
            rows = tables[table.name]
            join_condition = expr("id <=> offender")
            result.sound[table.name] = rows.join(
                violations, join_condition, "left_anti"
            )
            result.quarantined[table.name] = rows.join(violations, join_condition).drop(
                "offender"
            )
            pending.remove(table)
    return result


def find_unique_key_violations(tables: Tables) -> DataFrame:
    """Find duplicates in the given tables' declared unique keys and ``ASSUMED_UNIQUE_KEYS``."""
    declared_keys = {
        f"{table_name}.{'_'.join(key)}": key
        for table_name in tables
        for key in STORED_TABLES[table_name].unique
    }
    return union_all(
        find_duplicate_keys(tables[table_name], key).selectExpr(
            f"'{key_name}' AS key_name",
            "first_id",
            "last_id",
            "copies",
            f"{key_name in declared_keys} AS declared",
        )
        for key_name, key in (declared_keys | ASSUMED_UNIQUE_KEYS).items()
        if (table_name := key_name.partition(".")[0]) in tables
    )


def find_broken_references(tables: Tables) -> DataFrame:
    """Find catalog and order rows with dangling references, and order items whose variant belongs to another product."""
    products = tables["products"]
    variants = tables["product_variants"]
    image_links = tables["image_entities"]
    order_items = tables["order_items"]
    variant_parents = variants.selectExpr(
        "id AS variant_id", "product_id AS variant_parent"
    )
    variant_items = lookup_join(
        order_items.filter("variant_id IS NOT NULL"), variant_parents, "variant_id"
    )
    violations = [
        (
            "'variant_product'",
            "product_id",
            find_dangling_rows(variants, "product_id", products),
        ),
        (
            "'link_image'",
            "image_id",
            find_dangling_rows(image_links, "image_id", tables["images"]),
        ),
        (
            "'link_owner'",
            "entity_id",
            lookup_join(
                image_links,
                union_image_owners(products, variants),
                OWNER_KEY,
                "left_anti",
            ),
        ),
        (
            "'item_order'",
            "order_id",
            find_dangling_rows(order_items, "order_id", tables["shop_orders"]),
        ),
        (
            "'item_product'",
            "product_id",
            find_dangling_rows(order_items, "product_id", products),
        ),
        (
            "if(variant_parent IS NULL, 'item_variant', 'item_variant_parent')",
            "variant_id",
            variant_items.filter("NOT variant_parent <=> product_id"),
        ),
    ]
    return union_all(
        rows.selectExpr(
            f"{rule_expr} AS rule", "id AS row_id", f"{column} AS target_id"
        )
        for rule_expr, column, rows in violations
    )


def cascade_delete(
    tables: Tables, table_name: str, requested_ids: DataFrame
) -> DeletionResult:
    """Delete the rows matching ``requested_ids`` from a table and cascade the delete to dependent rows.

    Each request is evaluated independently. It is rejected entirely if a row in ``tables`` has a
    non-cascading foreign key to any row that the request would delete.
    """
    foreign_keys = [
        (table.name, fk)
        for table in STORED_TABLES.values()
        if table.name in tables
        for fk in table.foreign_keys
    ]
    delete_candidates = {table_name: requested_ids.selectExpr("id", "id AS request")}
    blockers = [
        requested_ids.selectExpr(
            "id AS request", "CAST(NULL AS string) AS blocker", "id"
        )
    ]
    for child, fk in foreign_keys:
        if fk.parent in delete_candidates:
            child_rows = lookup_join(
                tables[child],
                delete_candidates[fk.parent].toDF(fk.column, "request"),
                fk.column,
                "inner",
            )
            if fk.cascade:
                delete_candidates[child] = child_rows.select("id", "request")
            else:
                blockers.append(
                    child_rows.selectExpr("request", f"'{child}' AS blocker", "id")
                )
    blocker_counts = (
        union_all(blockers).distinct().groupBy("request").agg(count("blocker"))
    )
    result = DeletionResult(
        materialize(blocker_counts.toDF("id", "blocking_rows")), {}, {}
    )

    def apply_delete(table: str, column: str, ids_to_delete: DataFrame) -> None:
        for output_tables, join_type in (
            (result.deleted, "left_semi"),
            (result.remaining, "left_anti"),
        ):
            filtered_rows = lookup_join(
                tables[table],
                ids_to_delete.selectExpr(f"id AS {column}"),
                column,
                join_type,
            )
            output_tables[table] = filtered_rows.selectExpr(*tables[table].columns)

    apply_delete(table_name, "id", result.requests.filter("blocking_rows = 0"))
    for child, fk in foreign_keys:
        if fk.cascade and fk.parent in result.deleted:
            apply_delete(child, fk.column, result.deleted[fk.parent])
    return result


def _collect_violations(rows: DataFrame, table: Table, sound: Tables) -> DataFrame:
    violations = [check_rows(rows, table), check_unique(rows, table)]
    for fk in table.foreign_keys:
        if fk.parent in sound:
            dangling_rows = find_dangling_rows(rows, fk.column, sound[fk.parent])
            violations.append(
                dangling_rows.selectExpr("id", f"'{fk.column}_dangling' AS rule")
            )
    per_row = union_all(violations).groupBy(expr("id AS offender"))
    return materialize(
        per_row.agg(expr("sort_array(collect_set(rule)) AS broken_rules"))
    )
