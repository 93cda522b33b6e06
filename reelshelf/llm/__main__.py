"""Command-line entry point for the predefined corpus queries."""

import argparse
from collections.abc import Sequence

from reelshelf.llm import queries
from reelshelf.session import build_session

_QUERIES = (
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.embedding_duplicates,
    queries.near_duplicate_texts,
    queries.training_shards,
    queries.document_perplexities,
    queries.license_notices,
    queries.edited_token_counts,
    queries.replica_damage,
    queries.conversation_prefixes,
    queries.tokenizer_alignment,
    queries.document_quality,
    queries.quality_rule_costs,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelshelf.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        name = query.__name__.replace("_", "-")
        description = query.__doc__
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--data", required=True, help="folder of corpus tables")
        subparser.add_argument(
            "--target", required=True, help="new Parquet table for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
