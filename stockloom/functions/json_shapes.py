"""Strict JSON decoding.

``from_json`` is lenient: it coerces ``5`` to ``"5"``, accepts a single object as an array and ignores
trailing content. Here a document is well-formed only if it is exactly one JSON value
in which every declared field is missing, null or of the declared JSON type. A top-level ``null`` is
accepted as an array but not as an object.

A shape is a schema that mirrors the document: a dict for an object, a one-element list for an array,
and ``TEXT``, ``INTEGER`` or ``ANY`` for a value. ``ANY`` accepts everything and yields a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

JsonShape = dict | list | str

TEXT = "string"
INTEGER = "bigint"
ANY = "variant"

_FROM_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt'
)"""

# Matches a line that could be a number, boolean, object or array coerced to a string.
_MAYBE_NON_STRING_PATTERN = r"(?m)^([\[{]|(true|false|[-+.0-9eE]+)$)"


def decode_json(
    df: DataFrame, input_col: str, shape: JsonShape, output_col: str
) -> DataFrame:
    """Decode ``input_col`` into ``output_col`` and add a ``well_formed`` flag. Malformed documents decode to null."""
    value = "document.members['value']"
    checks = [_is_single_value_sql(input_col)]
    if isinstance(shape, dict):
        checks.append(f"{value} IS NOT NULL")
    # Variants preserve the JSON type but are slow, so only ambiguous documents are reparsed.
    checks.append(
        f"({_concat_strings_sql(value, shape)} NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
        f" OR forall({_parse_json_sql(input_col, shape, ANY)},"
        f" document -> document.corrupt IS NULL AND {_all_strings_sql(value, shape)}))"
    )
    # Use a generator to parse only once; a plain column would be reparsed by every downstream filter.
    result_sql = f"struct(coalesce({' AND '.join(checks)}, false), {value})"
    result_array_sql = f"transform({_parse_json_sql(input_col, shape, TEXT)}, document -> {result_sql})"
    decoded = df.selectExpr(
        "*", f"inline({result_array_sql}) AS (well_formed, {output_col})"
    )
    return decoded.withColumn(output_col, expr(f"if(well_formed, {output_col}, NULL)"))


def is_json(input_col: str) -> str:
    """Build a SQL predicate that checks a string is exactly one JSON value of any type. SQL NULL yields false."""
    return f"coalesce(forall({_parse_json_sql(input_col, TEXT, TEXT)}, document -> {_is_single_value_sql(input_col)}), false)"


def get_json_string(variant_col: str, path: str = "$") -> Column:
    """Extract the JSON string at ``path`` from a variant column, or null for any other type."""
    field_sql = f"try_variant_get({variant_col}, '{path}')"
    return expr(
        f"if(schema_of_variant({field_sql}) = 'STRING', CAST({field_sql} AS string), NULL)"
    )


def get_json_number(variant_col: str, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``. Returns 0 if missing or null, and null if non-numeric or out of range."""
    return expr(
        f"""CASE WHEN coalesce(schema_of_variant({variant_col}), 'VOID') = 'VOID' THEN CAST(0 AS {data_type})
        WHEN schema_of_variant({variant_col}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN try_cast({variant_col} AS {data_type})
        END"""
    )


def get_json_string_array(variant_col: str) -> Column:
    """Return the elements of a JSON array as strings, or an empty array for any other type."""
    return expr(
        f"coalesce(try_variant_get({variant_col}, '$', 'array<string>'), array())"
    )


def _parse_json_sql(input_col: str, shape: JsonShape, text_type: str) -> str:
    """Build SQL that parses the input into an array of one ``document``.

    The input is wrapped in an envelope and followed by a sentinel key, derived from its hash so it cannot be spoofed.
    """
    envelope = f"""concat('{{"members": {{"value": ', {input_col}, ', "', xxhash64({input_col}), '": null}}}}')"""
    schema = f"members map<string, {_to_spark_type(shape, text_type)}>, corrupt string"
    return f"array(from_json({envelope}, '{schema}', {_FROM_JSON_OPTIONS}))"


def _is_single_value_sql(input_col: str) -> str:
    """Build a SQL predicate for exactly one complete JSON value: only then is the sentinel the next key parsed."""
    return f"document.corrupt IS NULL AND map_keys(document.members) = array('value', string(xxhash64({input_col})))"


def _to_spark_type(shape: JsonShape, text_type: str) -> str:
    if isinstance(shape, dict):
        fields = (
            f"`{key}`: {_to_spark_type(field_shape, text_type)}"
            for key, field_shape in shape.items()
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(shape, list):
        return f"array<{_to_spark_type(shape[0], text_type)}>"
    return text_type if shape == TEXT else shape


def _concat_strings_sql(value: str, shape: JsonShape) -> str:
    """Build SQL that joins all ``TEXT`` fields of a value with newlines."""
    if isinstance(shape, dict):
        fields = (
            _concat_strings_sql(f"{value}.`{key}`", field_shape)
            for key, field_shape in shape.items()
        )
        return f"concat_ws(chr(10), {', '.join(fields)})"
    if isinstance(shape, list):
        return f"concat_ws(chr(10), transform({value}, item -> {_concat_strings_sql('item', shape[0])}))"
    return value if shape == TEXT else "''"


def _all_strings_sql(value: str, shape: JsonShape) -> str:
    """Build a SQL predicate that checks every ``TEXT`` field, parsed as a variant, is a string, null or missing."""
    if isinstance(shape, dict):
        return " AND ".join(
            _all_strings_sql(f"{value}.`{key}`", field_shape)
            for key, field_shape in shape.items()
        )
    if isinstance(shape, list):
        return f"coalesce(forall({value}, item -> {_all_strings_sql('item', shape[0])}), true)"
    return (
        f"coalesce(schema_of_variant({value}), 'VOID') IN ('VOID', 'STRING')"
        if shape == TEXT
        else "true"
    )
