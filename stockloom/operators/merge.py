"""Row-level changes to immutable tables: keyed updates, upserts and inserts with column defaults."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stockloom.schema import Field, Table


def update_rows(
    target: DataFrame, changes: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Update matching rows with the columns in ``changes``, which must have one row per key.

    A null in ``changes`` is written as a null. Keys missing from ``target`` are ignored.
    """
    keys = [on] if isinstance(on, str) else list(on)
    updated_columns = [column for column in changes.columns if column not in keys]
    change_structs = changes.selectExpr(
        *keys, f"struct({', '.join(updated_columns)}) AS _change"
    )
    update_template = "if(_change IS NULL, {0}, _change.{0}) AS {0}"
    columns = (
        update_template.format(column) if column in updated_columns else column
        for column in target.columns
    )
    return target.join(change_structs, keys, "left").selectExpr(*columns)


def upsert_rows(
    target: DataFrame, source: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Replace whole rows by key, and insert those whose key is new."""
    keys = [on] if isinstance(on, str) else list(on)
    return (
        target.join(source, keys, "left_anti")
        .unionByName(source)
        .selectExpr(*target.columns)
    )


def with_defaults(
    rows: DataFrame,
    table: Table,
    written_at: Column | datetime,
    fill_nulls: bool = False,
) -> DataFrame:
    """Conform rows to a table's schema, as an ``INSERT`` would.

    Omitted columns take their default, or null if they have none. Explicit nulls are preserved, unless
    ``fill_nulls`` is set to treat them as omitted. Columns that are not in the schema are dropped.
    """
    input_columns = set(rows.columns)
    missing = [
        field.name for field in table.fields if field.required and not field.default
    ]
    if missing := [name for name in missing if name not in input_columns]:
        raise ValueError(f"new rows of {table.name} need the columns {missing}")

    def build_value_sql(field: Field) -> str:
        if field.name not in input_columns:
            return field.default or "NULL"
        return (
            f"coalesce({field.name}, {field.default})"
            if fill_nulls and field.default
            else field.name
        )

    columns = (
        f"CAST({build_value_sql(field)} AS {field.type}) AS {field.name}"
        for field in table.fields
    )
    return rows.withColumn("written_at", lit(written_at)).selectExpr(*columns)
