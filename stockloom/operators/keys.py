"""Primary keys and public ids for new rows, deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    expr,
    lit,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from stockloom.operators.joins import lookup_join, semi_join, union_all
from stockloom.operators.ordering import SortOrder, number_rows
from stockloom.runtime import materialize

# Set this to a secret if public ids must not be guessable from SKUs.
SALT_CONFIG_KEY = "spark.stockloom.publicIdSalt"

PRODUCT_ID_LENGTH = 16
VARIANT_ID_LENGTH = 12
FILE_ID_LENGTH = 12

_MAX_ID_ATTEMPTS = 20


def get_max_id(*id_columns: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, or 0 if they are empty.

    Pass the foreign keys that reference a table along with its own ids, so that a new row cannot
    inherit the orphaned variants or image links of a deleted row.
    """
    ids = union_all(column.toDF("id") for column in id_columns)
    return ids.selectExpr("coalesce(max(id), 0)").first()[0]


def assign_ids(
    rows: DataFrame, order: SortOrder, last_id: int, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting after ``last_id``."""
    return number_rows(rows, order, name).withColumn(name, col(name) + last_id)


def public_id(key: str, length: int, salt: str) -> Column:
    """Derive an id of up to 43 URL-safe characters from the salted SHA-256 of a key column."""
    digest = unhex(sha2(concat(lit(f"{salt}:"), col(key).cast("string")), 256))
    return translate(substring(base64(digest), 1, length), "+/", "-_")


def assign_public_ids(
    rows: DataFrame,
    key: str,
    length: int,
    taken: DataFrame | None = None,
    name: str = "uuid",
) -> DataFrame:
    """Assign each row a unique public id that is not in ``taken``. ``key`` must uniquely identify the rows.

    Hash collisions are rare, but possible among billions of short ids. Colliding rows are rehashed
    with a different salt until no collisions remain.
    """
    salt = f"{rows.sparkSession.conf.get(SALT_CONFIG_KEY, '')}:{length}"
    with_ids = rows.withColumn(name, public_id(key, length, salt))
    for attempt in range(_MAX_ID_ATTEMPTS):
        used_ids = with_ids.select(name)
        if taken is not None:
            used_ids = used_ids.union(semi_join(taken.toDF(name), used_ids))
        collisions = (
            used_ids.groupBy(name)
            .agg(expr("count(*) > 1 AS _clashes"))
            .filter("_clashes")
        )
        if collisions.isEmpty():
            return with_ids
        if not rows.groupBy(key).count().filter("count > 1").isEmpty():
            raise ValueError(f"{key} does not identify the rows")
        rehashed_id = public_id(key, length, f"{salt}:{attempt}")
        updated_id = when(col("_clashes"), rehashed_id).otherwise(col(name))
        with_ids = materialize(
            lookup_join(with_ids, collisions, name)
            .withColumn(name, updated_id)
            .drop("_clashes")
        )
    raise ValueError(f"cannot draw distinct ids of only {length} characters")
