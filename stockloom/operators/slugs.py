"""Unique URL slugs: each row, in order, gets the first available of ``base``, ``base-1``, ``base-2``, ...

A row number per base slug is not enough, because a name may itself end in a number: the bases
``a, a, a-1`` must produce ``a, a-1, a-1-1``. Collisions only occur within a *family*, the bases that differ
only in numeric suffixes. A family with a single base is simply ranked, and one with several is processed
sequentially in one task.

Skewed families too large for one task use a rank-based algorithm. The slug ``a-3`` has only two candidates:
a row of the *parent* base ``a`` that reaches suffix 3, and the first row of the base ``a-3``, which has a
*claim* on that suffix. So only claims need to be resolved. Each successful claim leaves a gap in its parent's
suffix sequence, and a row's suffix is its rank plus the preceding gaps. Ranks and gap counts are running
sums, which can be distributed across tasks when one name is very common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    xxhash64,
)

from stockloom.functions.text import unicode_slug
from stockloom.operators.folds import with_running_admitted_count
from stockloom.operators.joins import lookup_join, semi_join
from stockloom.operators.ordering import (
    OrderedGroups,
    find_hot_groups,
    build_ordered_groups,
)
from stockloom.runtime import materialize

# Matches a suffix that the counter could generate. No table has enough rows to exceed 18 digits.
_COUNTER_PATTERN = r"-([1-9][0-9]{0,17})\z"
_NUMERIC_SUFFIXES_PATTERN = r"(-[0-9]++)++\z"


def generate_unique_slugs(
    names: DataFrame, order: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Generate slugs from the ``name`` column, prioritizing rows by ``order``, which must be unique per ``scope``.

    Returns the scope and order columns, ``base_slug`` and ``slug``. Slugs are unique per scope.
    """
    family_keys = [*scope, "_family"]
    columns = [*scope, order, "base_slug"]
    base_slugs = names.select(*scope, order, unicode_slug("name").alias("base_slug"))
    rows = materialize(
        base_slugs.withColumn(
            "_family", regexp_replace("base_slug", _NUMERIC_SUFFIXES_PATTERN, "")
        )
    )
    hot_groups = find_hot_groups(rows, family_keys)
    if not hot_groups:
        return _served_by_family(rows, family_keys, order).select(*columns, "slug")
    is_hot = xxhash64(*family_keys).isin(*hot_groups)
    hot_slugs = _assign_slugs_by_rank(
        rows.filter(is_hot).select(*columns), scope, order
    )
    return hot_slugs.unionByName(
        _served_by_family(rows.filter(~is_hot), family_keys, order).select(
            *columns, "slug"
        )
    )


def _served_by_family(rows: DataFrame, family_keys: list[str], order: str) -> DataFrame:
    """Add ``slug`` for families that each fit in one task. Only those with multiple bases are processed in Python."""

    def assign_slugs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_slugs, last_suffix = set(), Counter()
        for batch in batches:
            slugs = []
            for rank, base in zip(
                batch["rank"].to_pylist(), batch["base_slug"].to_pylist()
            ):
                if rank == 1:
                    used_slugs, last_suffix = set(), Counter()
                slug = base
                while slug in used_slugs:
                    last_suffix[base] += 1
                    slug = f"{base}-{last_suffix[base]}"
                used_slugs.add(slug)
                slugs.append(slug)
            yield batch.append_column("slug", pa.array(slugs, batch["base_slug"].type))

    family_window = Window.partitionBy(*family_keys).orderBy(order)
    full_window = family_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_multiple_bases = (
        ~F.min("base_slug")
        .over(full_window)
        .eqNullSafe(F.max("base_slug").over(full_window))
    )
    ranked = rows.withColumns(
        {"rank": row_number().over(family_window), "contested": has_multiple_bases}
    )
    single_base = ranked.filter("NOT contested").selectExpr(
        "*", "concat_ws('-', base_slug, string(nullif(rank - 1, 0))) slug"
    )
    # The window already produces this partitioning and ordering, so Spark plans no extra shuffle or sort.
    multi_base = (
        ranked.filter("contested")
        .repartition(*family_keys)
        .sortWithinPartitions(*family_keys, order)
    )
    return single_base.unionByName(
        multi_base.mapInArrow(assign_slugs, single_base.schema)
    )


def _assign_slugs_by_rank(
    rows: DataFrame, scope: Sequence[str], order: str
) -> DataFrame:
    """Add ``slug`` using the rank-based algorithm, which handles families of any size."""
    base_keys = [*scope, "base_slug"]
    rows_and_claims = rows.unionByName(
        _find_suffix_claims(rows, base_keys, order), allowMissingColumns=True
    )
    base_and_parent = array_distinct(
        array("base_slug", regexp_replace("base_slug", _COUNTER_PATTERN, ""))
    )
    hot_groups = find_hot_groups(
        rows.withColumn("base_slug", explode(base_and_parent)), base_keys
    )
    # For a regular row, ``served`` is its rank. For a claim, it counts the parent's preceding rows.
    counted = build_ordered_groups(
        rows_and_claims, base_keys, [order], hot_groups
    ).running_sums(served=expr("int(number IS NULL)"))
    rows_and_claims = materialize(counted.result())

    claims = rows_and_claims.filter("number IS NOT NULL").selectExpr(
        *base_keys, "number", "number - served AS room"
    )
    ordered_claims = build_ordered_groups(
        claims,
        base_keys,
        ["number"],
        find_hot_groups(claims, base_keys) if hot_groups else {},
    )
    gaps = _count_skipped_suffixes(
        materialize(_resolve_suffix_claims(ordered_claims)), base_keys
    )

    ranked = rows_and_claims.filter("number IS NULL").selectExpr(
        *base_keys, order, "served", "0 AS holes"
    )
    rows_and_gaps = build_ordered_groups(
        ranked.unionByName(gaps, allowMissingColumns=True),
        base_keys,
        ["served", "holes"],
        hot_groups,
    )
    with_offsets = (
        rows_and_gaps.running_sums(skipped=col("holes")).result().filter("holes = 0")
    )
    slug_expr = (
        "concat_ws('-', base_slug, string(nullif(served - 1 + skipped, 0))) AS slug"
    )
    return with_offsets.selectExpr(*scope, order, "base_slug", slug_expr)


def _find_suffix_claims(rows: DataFrame, base_keys: list[str], order: str) -> DataFrame:
    """Return the first row of each base that is another base plus a numeric suffix, keyed by that parent base."""
    first_rows = (
        rows.filter(col("base_slug").rlike(_COUNTER_PATTERN))
        .groupBy(*base_keys)
        .agg(F.min(order).alias(order))
    )
    claim_columns = {
        "number": regexp_extract("base_slug", _COUNTER_PATTERN, 1).try_cast("bigint"),
        "base_slug": regexp_replace("base_slug", _COUNTER_PATTERN, ""),
    }
    return semi_join(
        first_rows.withColumns(claim_columns), rows.select(*base_keys).distinct()
    )


def _resolve_suffix_claims(ordered_claims: OrderedGroups) -> DataFrame:
    """Add ``won_below`` to each claim: the number of successful claims on lower suffixes of the same parent.

    A claim succeeds if that count is at most its ``room``, the number of lower suffixes that the parent's
    preceding rows do not need. This step assumes that every parent keeps its own unsuffixed slug.
    """
    if not ordered_claims.slices:
        with_capacity = ordered_claims.transform(
            lambda rows: rows.withColumn("places", col("room") + 1)
        )
        return with_running_admitted_count(
            with_capacity, "places", "won_below"
        ).result()

    # For very large groups, fold only the claims that can fail. A claim fails unless ``shortfall`` lower claims
    # already failed, so among claims with the same shortfall, only the first ``shortfall`` can fail.
    base_keys = list(ordered_claims.keys)
    shortfall = expr("rank - 1 - room")
    ranked = ordered_claims.numbered("rank").transform(
        lambda rows: materialize(rows.withColumn("shortfall", shortfall))
    )
    by_shortfall = build_ordered_groups(
        ranked.result().filter("shortfall > 0"), [*base_keys, "shortfall"], ["number"]
    ).numbered("turn")
    candidates = build_ordered_groups(
        materialize(by_shortfall.result().filter("turn <= shortfall")),
        base_keys,
        ["number"],
    )
    with_failure_counts = with_running_admitted_count(
        candidates, "shortfall", "lost_below"
    )
    failed = (
        with_failure_counts.result()
        .filter("lost_below < shortfall")
        .selectExpr(*base_keys, "number", "0 AS wins")
    )
    flagged = ranked.transform(
        lambda rows: materialize(
            rows.join(failed, [*base_keys, "number"], "left").fillna(1, "wins")
        )
    )
    return (
        flagged.running_sums(won=col("wins"))
        .result()
        .withColumn("won_below", expr("won - wins"))
    )


def _count_skipped_suffixes(claims: DataFrame, base_keys: list[str]) -> DataFrame:
    """Count the suffixes that each base must skip after ``served`` of its rows have been assigned a slug."""
    # A base whose unsuffixed slug is already taken needs one extra suffix. This shifts its rows up by one until
    # the lowest successful claim with zero slack, which now fails and frees its suffix, ending the shift.
    shift_bounds = (
        claims.filter("won_below = room")
        .groupBy(*base_keys)
        .agg(F.min("number").alias("absorber"))
    )
    displaced = _find_displaced_bases(claims, shift_bounds, base_keys)
    shifts = displaced.join(shift_bounds, base_keys, "left").withColumn(
        "pushed", lit(True)
    )
    successful = lookup_join(
        claims.filter("won_below <= room"), shifts, base_keys
    ).filter("NOT number <=> absorber")
    shift_expr = "if(pushed AND coalesce(number < absorber, true), 1, 0)"
    gaps = successful.selectExpr(
        *base_keys, f"number - won_below - {shift_expr} AS served"
    )
    gaps = gaps.unionByName(displaced.selectExpr(*base_keys, "0 AS served"))
    return gaps.groupBy(*base_keys, "served").agg(count("*").alias("holes"))


def _find_displaced_bases(
    claims: DataFrame, shift_bounds: DataFrame, base_keys: list[str]
) -> DataFrame:
    """Return the bases whose slug was assigned to a row of their parent. Each iteration descends one suffix level."""

    def to_child_bases(df: DataFrame, suffix_col: str) -> DataFrame:
        return df.withColumn(
            "base_slug", concat_ws("-", "base_slug", suffix_col)
        ).select(*base_keys)

    displaced = frontier = to_child_bases(claims.filter("won_below > room"), "number")
    while not (
        frontier := to_child_bases(shift_bounds.join(frontier, base_keys), "absorber")
    ).isEmpty():
        frontier = materialize(frontier)
        displaced = displaced.unionByName(frontier)
    return displaced
