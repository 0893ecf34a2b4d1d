"""Read Parquet tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.schema import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a stored table has missing columns, unexpected columns or mismatched types."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, name: str, strict: bool = True
) -> DataFrame:
    """Read Parquet files using the declared schema of table ``name``.

    Spark fills missing columns with nulls. ``strict`` raises on a schema mismatch instead, at the cost of a footer read.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if strict:
        require_schema(name, found=spark.read.parquet(path).schema, declared=df.schema)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, strict: bool = False
) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name, strict)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def require_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same columns and types, in any order."""
    found_columns, declared_columns = (
        {field.simpleString() for field in schema} for schema in (found, declared)
    )
    if found_columns != declared_columns:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(declared_columns - found_columns)} "
            f"and has unexpected {sorted(found_columns - declared_columns)}"
        )
