"""Command-line entry point: ``python -m shelfrank.llm QUERY DATA_DIR TARGET``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import queries
from shelfrank.sources.scratch import temporary_checkpoints
from shelfrank.sources.versions import replace_table

QUERIES = (
    queries.url_verdicts,
    queries.rule_verdicts,
    queries.rule_ablations,
    queries.quality_scores,
    queries.personal_data,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.token_lengths,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the corpus's tables")
        subparser.add_argument("target", help="the table that the result replaces")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"shelfrank {args.query.__name__}"
    ).getOrCreate()
    with temporary_checkpoints():
        replace_table(args.query(spark, args.data_dir), args.target)


if __name__ == "__main__":
    main()
