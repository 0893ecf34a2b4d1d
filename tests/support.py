"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.runtime import build_session
from stockloom.schema import TABLE_SCHEMAS, STORED_TABLES

NOW = datetime(2025, 7, 1, tzinfo=UTC)

_DEFAULTS_BY_TYPE = {
    "bigint": 0,
    "int": 0,
    "string": "",
    "boolean": False,
    "timestamp": NOW,
}


def build_local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a large UTC offset and daylight saving time to catch timezone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    spark = build_session("stockloom-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset) -> datetime:
    return NOW + timedelta(**offset)


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns omitted from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def table(spark: SparkSession, name: str, rows=()) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted required columns with defaults."""
    return create_df(spark, TABLE_SCHEMAS[name], _fill_defaults(name, rows))


def write_rows(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[name], _fill_defaults(name, rows)), path
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def only(rows, *columns: str) -> list[dict]:
    return [{column: row.get(column) for column in columns} for row in rows]


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that column names and values match, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_records(dataset) if isinstance(dataset, DataFrame) else dataset,
            )
        )
        for dataset in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _to_arrow_table(schema_ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _fill_defaults(name: str, rows) -> list:
    fields = STORED_TABLES[name].fields if name in STORED_TABLES else ()
    defaults = {
        field.name: _DEFAULTS_BY_TYPE.get(field.type, Decimal(0))
        for field in fields
        if field.required
    }
    return [defaults | row if isinstance(row, dict) else row for row in rows]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 9) if isinstance(value, float) else value
