"""Number parsing for manually entered text.

The parsers saturate instead of overflowing: an out-of-range number is clamped to a bound of the same
sign. Callers can therefore distinguish negative values from overflow and downcast with ``try_cast``.
Both parsers take the name of a string column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Patterns for the numeric prefix of a cell. Digits and signs are ASCII only.
LEADING_INTEGER = r"^[+-]?[0-9]+"
LEADING_HEXADECIMAL = r"^[+-]?0[xX]0*([0-9a-fA-F]+)"
LEADING_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Both bounds are far outside the range of the target columns and exactly representable as doubles.
_INTEGER_BOUND = 1e15
_PRICE_BOUND = 1e9


def parse_leading_integer(column: str) -> Column:
    """Parse the leading integer (hexadecimal if prefixed with ``0x``) as a bigint, defaulting to 0."""
    value_sql = f"""
        CASE WHEN {column} RLIKE r'{LEADING_HEXADECIMAL}'
            THEN if(startswith({column}, '-'), -1, 1)
                * double(concat('0x', regexp_extract({column}, r'{LEADING_HEXADECIMAL}', 1), 'p0'))
            ELSE double(coalesce(regexp_substr({column}, r'{LEADING_INTEGER}'), '0'))
        END"""
    return expr(
        f"bigint(greatest(-{_INTEGER_BOUND}D, least({_INTEGER_BOUND}D, {value_sql})))"
    )


def parse_leading_price(column: str) -> Column:
    """Parse the leading decimal number, defaulting to 0, and round it half away from zero to cents.

    Rounding uses the exact decimal value, so ``1.005`` gives 1.01. The cast to double only guards
    against exponents too extreme for exact arithmetic.
    """
    number_sql = f"coalesce(regexp_substr({column}, r'{LEADING_DECIMAL}'), '0')"
    return expr(f"""
        CAST(CASE
            WHEN abs(double({number_sql})) < 0.001 THEN '0'
            WHEN abs(double({number_sql})) < {_PRICE_BOUND} THEN {number_sql}
            WHEN startswith({column}, '-') THEN '-{_PRICE_BOUND}'
            ELSE '{_PRICE_BOUND}'
        END AS decimal(12,2))""")


def format_decimal(amount: Column) -> Column:
    """Format an amount as a string without trailing fractional zeros: ``20.5``, ``200``, ``0``."""
    return regexp_replace(amount.cast("string"), r"\.0*\z|(\.[0-9]*?)0+\z", "$1")
