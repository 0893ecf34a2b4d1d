"""Locale-independent trimming, slug generation and email normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    regexp_replace,
    split,
    translate,
)

# ASCII whitespace controls, the Unicode space, line and paragraph separators, and the BOM.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_WHITE_SPACE_CLASS = r"\t-\r\p{Z}\x{FEFF}"

# Characters removed from Unicode slugs because they break URLs.
URL_UNSAFE_PATTERN = r"""[<>"'`%{}|\\^\[\]\x00-\x1f\x7f-\x9f]"""

# The only non-ASCII letters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_UNICODE_TO_ASCII_LOWER = {"\u0130": "i", "\u212a": "k"}


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_email(email: Column | str) -> Column:
    """Normalize an order email for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(email))


def unicode_slug(name: Column | str) -> Column:
    """Build a URL slug that preserves case, Chinese and emoji: ``Dog / \u8c93 100%`` becomes ``Dog-\u8c93-100``."""
    return _hyphenate(
        name, separators=f"[/{_WHITE_SPACE_CLASS}]+", dropped=URL_UNSAFE_PATTERN
    )


def ascii_slug(name: Column | str) -> Column:
    """Build a lowercase ASCII URL slug: ``Tug/Rope 50%`` becomes ``tugrope-50``."""
    lowercased = translate(
        name,
        ascii_uppercase + "".join(_UNICODE_TO_ASCII_LOWER),
        ascii_lowercase + "".join(_UNICODE_TO_ASCII_LOWER.values()),
    )
    return _hyphenate(
        lowercased, separators=f"[{_WHITE_SPACE_CLASS}]+", dropped="[^a-z0-9_-]+"
    )


def _hyphenate(text: Column | str, separators: str, dropped: str) -> Column:
    """Split ``text`` on ``separators``, remove matches of ``dropped`` and join the words with single hyphens."""
    words = split(
        regexp_replace(regexp_replace(text, separators, "-"), dropped, ""), "-"
    )
    return array_join(array_remove(words, ""), "-")
