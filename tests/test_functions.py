"""Test column functions against Python's parsers using generated inputs.

Hypothesis only generates the inputs. They are batched into one DataFrame because a Spark job per input would take hours.
"""

import csv
import json
import re
from datetime import UTC, datetime
from decimal import Decimal

from hypothesis import HealthCheck, given
from hypothesis import settings as generation
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stockloom.functions.instants import utc_day, utc_month
from stockloom.functions.json_shapes import INTEGER, TEXT, decode_json
from stockloom.functions.numbers import format_decimal
from stockloom.functions.text import ascii_slug, trim, unicode_slug
from stockloom.operators import feeds
from stockloom.sources import sheets
from tests import sequential
from tests.support import (
    NOW,
    assert_same_rows,
    create_df,
    collect_records,
    table,
    collect_sorted_tuples,
)


def examples(strategy, max_examples=1500) -> list:
    samples = []

    @generation(
        max_examples=max_examples,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def collect_samples(value):
        samples.append(value)

    collect_samples()
    return samples


def text_strategy(*tokens):
    return st.lists(st.sampled_from(tokens), max_size=8).map("".join)


def test_trim_and_slug_functions_follow_unicode_categories(spark):
    names = [
        f"{char}a{char}B{char}"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    ]
    slugs_df = create_df(spark, "name string", zip(names)).select(
        "name", trim("name"), unicode_slug("name"), ascii_slug("name")
    )
    whitespace_pattern = re.compile(f"[{sequential.WHITESPACE_CHARS}]")
    for name, trimmed, slug, ascii_result in collect_sorted_tuples(
        slugs_df.toDF("name", "trimmed", "slug", "plain")
    ):
        assert (trimmed, slug) == (
            name.strip(sequential.WHITESPACE_CHARS),
            sequential.base_slug(name),
        )
        assert ascii_result == re.sub(
            "[^a-z0-9_-]", "", whitespace_pattern.sub("-", name.lower())
        ).strip("-")


def test_numeric_cell_parsing_matches_reference(spark):
    cells = examples(
        text_strategy(
            *"+-.eExX0015f9 ,", "0x", "005", "2147483647", "99999999", "0" * 45
        )
    )
    feed = table(
        spark,
        "feed_rows",
        [(NOW, "variants", 2, ["", "", "", text, "", text]) for text in cells],
    )
    for row in collect_records(feeds.variant_rows(feed)):
        expected = sequential.parse_row(row)
        assert row["delta"] == max(-(10**15), min(10**15, expected["delta"]))
        assert (row["price"] if 0 <= row["price"] < 10**8 else None) == expected[
            "price"
        ]


def test_format_decimal_strips_trailing_zeros(spark):
    amounts = [
        Decimal(cents) / 100
        for cents in examples(st.integers(0, 10**10 - 1), 200)
        + [0, 10, 100, 1000, 10050]
    ]
    formatted_df = create_df(spark, "amount decimal(10,2)", zip(amounts)).withColumn(
        "text", format_decimal(col("amount"))
    )
    assert all(
        text == f"{amount.normalize():f}"
        for amount, text in collect_sorted_tuples(formatted_df)
    )


def test_days_and_months_are_in_utc(spark):
    timestamps = examples(
        st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30), timezones=st.just(UTC)),
        500,
    )
    dates_df = create_df(spark, "at timestamp", zip(timestamps)).withColumns(
        {"day": utc_day("at"), "month": utc_month("at")}
    )
    assert all(
        (day, month) == (ts.date(), ts.isoformat()[:7])
        for ts, day, month in collect_sorted_tuples(dates_df)
    )


JSON_SHAPE = {
    "a": TEXT,
    "b": INTEGER,
    "c": {"a": TEXT},
    "d": [{"a": TEXT, "d": [TEXT]}],
}


def fits(value, schema) -> bool:
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            fits(value.get(key), field_schema) for key, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(fits(item, schema[0]) for item in value)
    return (
        isinstance(value, str)
        if schema == TEXT
        else type(value) is int and -(2**63) <= value < 2**63
    )


def is_well_formed(text: str) -> bool:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return value is not None and fits(value, JSON_SHAPE)


def test_json_validation_matches_reference(spark):
    scalars = st.sampled_from(
        [None, None, "", "x", "12", "true", "[", "a\n1", True, 0, -7, 2**63, 1.5, 1e30]
    )
    keys = st.sampled_from(["a", "b", "c", "d", "other", "corrupt"])
    values = st.recursive(
        scalars,
        lambda inner: st.lists(inner, max_size=2)
        | st.dictionaries(keys, inner, max_size=2),
    )
    documents = st.dictionaries(keys, values, max_size=3).map(json.dumps) | values.map(
        json.dumps
    )
    # Corrupt documents by inserting a token, or replacing a character with one, at an arbitrary position.
    corruption_tokens = st.sampled_from(
        [
            "",
            " ",
            ",",
            "}",
            "}}",
            "]",
            '"',
            "\\",
            "0",
            "NaN",
            "/**/",
            ', "z": {}',
            '}, "z": {"y": 1',
        ]
    )
    corrupted_documents = st.builds(
        lambda text, offset, delete_count, token: text[: len(text) - offset]
        + token
        + text[len(text) - offset + delete_count :],
        documents,
        st.integers(0, 12),
        st.integers(0, 1),
        corruption_tokens,
    )
    bodies = create_df(
        spark, "body string", zip(examples(documents) + examples(corrupted_documents))
    )
    validity_by_body = dict(
        collect_sorted_tuples(
            decode_json(bodies, "body", JSON_SHAPE, "value"), "body", "well_formed"
        )
    )
    assert 100 < sum(validity_by_body.values()) < len(validity_by_body) - 100
    assert [
        body
        for body, is_valid in validity_by_body.items()
        if is_valid != is_well_formed(body)
    ] == []


def test_csv_round_trip_preserves_cells(spark, tmp_path):
    cell = text_strategy(*'",\\\r\n\t #a貓\0', "\r\n")
    rows = [
        (NOW, "products", i, cells)
        for i, cells in enumerate(examples(st.lists(cell, max_size=13), 600))
    ]
    feed = table(spark, "feed_rows", rows)
    sheets.write_sheets(feed, str(tmp_path / "export"))
    assert_same_rows(
        sheets.cells_to_columns(sheets.read_sheets(spark, str(tmp_path / "export"))),
        sheets.cells_to_columns(feed),
    )

    for path in (tmp_path / "export").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for row_no, *cells in list(csv.reader(file))[1:]:
                assert cells == (rows[int(row_no)][3] + [""] * 13)[:13]
