"""Run one corpus query over a data folder and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stockloom.llm import queries
from stockloom.runtime import build_session, scratch_scope

COMMANDS = (
    queries.language_id,
    queries.line_dedup,
    queries.minhash_dedup,
    queries.substring_dedup,
    queries.document_fingerprints,
    queries.embedding_dedup,
    queries.sentencepiece_round_trip,
    queries.wavelet_token_shards,
    queries.sequence_packing,
    queries.balanced_shards,
    queries.collapsed_runs,
    queries.conversation_prefixes,
    queries.exact_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m stockloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder with one <table>.parquet per table",
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session(f"stockloom {args.query.__name__}")
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
