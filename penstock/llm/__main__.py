"""``python -m penstock.llm <query> --tables <folder>``: run one corpus operator with its production settings."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from penstock.llm import queries
from penstock.session import get_session, temporary_scratch

QUERIES = (
    queries.document_languages,
    queries.document_likelihoods,
    queries.document_quality,
    queries.rule_verdicts,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.document_token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="penstock.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--tables", required=True, help="a folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with temporary_scratch():
        args.query(spark or get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
