"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stockloom.llm.fragments import get_tokenizer_path
from stockloom.llm.queries import EOS_TOKEN_ID, WORD_TOKENIZER
from tests.support import create_df

Row = tuple[int | None, str | None]

# Names the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id digest key range size shard slot start end position ids lines n_lines n_words removed_lines removed_words "
    "score lang_pred kept component_id payload _id _digest _key _range _lines _fields _copy _route _prediction a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "12 + 3.5 = !?",
    "naïve café İstanbul ΟΔΟΣ 中文没有空格。😀   \x85\x1c\x00 end",
    "It's <|endoftext|> and <|ENDOFTEXT|>, they'd say... 'twas ́odd.\r\n",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with occasional sentence and line breaks."""
    rng = random.Random(seed)
    base26_words = (
        np.base_repr(rng.randrange(vocab_size) + 26, 26) for _ in range(num_words)
    )
    digits_to_letters = str.maketrans("0123456789", "QRSTUVWXYZ")
    return "".join(
        word.translate(digits_to_letters).lower()
        + rng.choice([" "] * 20 + [". ", ".\n"])
        for word in base26_words
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[Row]:
    """Return rows covering edge-case texts, a duplicated long text, null IDs, duplicate rows and a duplicate ID."""
    long_text = generate_text(1, long_text_words)
    short_text = generate_text(2, 150)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        *[(-(2**62), long_text), (2**62, long_text)],
        *[(None, short_text), (None, short_text), (None, None)],
        *[
            (9100, short_text),
            (9100, short_text),
            (9101, short_text),
            (9101, short_text),
            (9101, generate_text(3, 150)),
        ],
    ]


def documents(
    spark: SparkSession, rows: list[Row], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with three partitions, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return add_conflicting_columns(docs_df) if clashing else docs_df


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(
    result: list[dict], *overwritten_columns: str
) -> None:
    assert {
        row[name]
        for row in result
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    } == {"mine"}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@cache
def library_tokenizer(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference_tokenizer(
    text: str | None, name: str = WORD_TOKENIZER
) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
