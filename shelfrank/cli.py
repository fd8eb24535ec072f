"""Command-line interface. Each subcommand runs one job, and its arguments map to that job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.model import ALSParams
from shelfrank.operators.tuning import LOWER_IS_BETTER
from shelfrank.plans import (
    end_to_end,
    evaluate,
    ingest,
    publish,
    refresh,
    search,
    split,
    train,
)
from shelfrank.queries import catalog
from shelfrank.streaming import ingest as stream_ingest
from shelfrank.streaming import monitoring, shelves

MAX_REPORT_ROWS = 100  # max rows printed to the terminal


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, job, is_report = (options.pop(key) for key in ("command", "job", "is_report"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"shelfrank {name}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif is_report:
        for df in (
            [result]
            if isinstance(result, DataFrame)
            else [result.quality, result.timings]
        ):
            df.show(MAX_REPORT_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Book recommendations from shelf data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable,
        *flags: str,
        is_report: bool = False,
        epilog: str | None = None,
    ) -> None:
        """Register a subcommand with the job's required parameters as positionals and ``flags`` as options."""
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, is_report=is_report)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if (
                parameter.default is parameter.empty
                and parameter.kind is not parameter.VAR_KEYWORD
            ):
                subparser.add_argument(parameter.name)
        for flag in flags:
            subparser.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[flag])

    add_command("convert", ingest.convert_interactions, "--header")
    add_command("convert-maps", ingest.convert_id_maps, "--header")
    add_command("quarantine", ingest.quarantine_lines)
    add_command("validate", ingest.validate)
    add_command("store-by-user", ingest.store_by_user)
    add_command("merge", refresh.merge_updates)
    add_command("split", split.split, "--weights", "--seed")

    fit_flags = "--setting", "--iterations"
    train_flags = (
        "--tune",
        "--metric",
        "--labels-path",
        "--reuse-labels",
        "--fraction",
        "--seed",
    )
    add_command("train", train.train, *train_flags, *fit_flags, is_report=True)
    add_command("evaluate", evaluate.evaluate, "--k", is_report=True)
    add_command("run", end_to_end.run_end_to_end, *fit_flags, is_report=True)
    add_command("extend-labels", refresh.extend_stored_labels)
    add_command("fold-in", refresh.fold_into_model)
    add_command("continue", refresh.continue_training, "--iterations")
    add_command("refresh", refresh.refresh_model, "--iterations", "--k")
    add_command("retrain", refresh.retrain_and_promote, *fit_flags, is_report=True)
    add_command("import-model", ingest.import_mllib_model)
    add_command("export-model", publish.export_mllib_model)

    add_command("index", search.build_indexes, "--n-trees", is_report=True)
    add_command(
        "retrieve", search.retrieve, "--k", "--users-path", "--n-trees", "--search-k"
    )
    add_command(
        "request",
        search.answer_request,
        "--k",
        "--n-trees",
        "--search-k",
        is_report=True,
    )
    add_command(
        "compare-search",
        search.compare_searches,
        "--fraction",
        "--target",
        "--k",
        is_report=True,
    )
    add_command("publish", publish.publish, "--k")
    add_command("export", publish.export_vectors)
    add_command(
        "query",
        catalog.run_query,
        "--target",
        is_report=True,
        epilog=catalog.describe_queries(),
    )

    stream_flags = "--every", "--files-per-batch"
    add_command("stream-convert", stream_ingest.convert_and_split, *stream_flags)
    add_command("stream-triples", stream_ingest.collect_triples, *stream_flags)
    add_command("stream-shelves", shelves.track_shelves, *stream_flags)
    add_command(
        "stream-recommend", shelves.refresh_recommendations, "--k", *stream_flags
    )
    add_command("stream-score", monitoring.score_updates, *stream_flags)
    add_command("stream-monitor", monitoring.track_daily_error, *stream_flags)
    return parser


def parse_setting(text: str) -> ALSParams:
    reg, alpha, rank = text.split(",")
    return ALSParams(float(reg), float(alpha), int(rank))


OPTIONS = {
    "--header": {
        "action": "store_true",
        "help": "skip header lines instead of reading them as data",
    },
    "--weights": {
        "type": float,
        "nargs": 3,
        "help": "chances of train, validation and test",
    },
    "--seed": {"type": int, "help": "seed of all random draws"},
    "--tune": {
        "action": "store_true",
        "help": "fit the whole grid of settings and keep the best",
    },
    "--metric": {"choices": list(LOWER_IS_BETTER), "help": "what validation measures"},
    "--setting": {
        "type": parse_setting,
        "metavar": "REG,ALPHA,RANK",
        "help": "hyper-parameters",
    },
    "--iterations": {"type": int, "help": "how often books and users are solved"},
    "--labels-path": {"help": "where label dictionaries are kept apart from the model"},
    "--reuse-labels": {
        "action": "store_true",
        "help": "use the dictionaries at --labels-path, if any",
    },
    "--fraction": {"type": float, "help": "share to sample"},
    "--k": {"type": int, "help": "books per list"},
    "--n-trees": {"type": int, "help": "trees to build, or to search"},
    "--search-k": {
        "type": int,
        "help": "distinct candidates to examine per user; -1 is 500 per tree",
    },
    "--users-path": {"help": "a table whose user_id column names the users to serve"},
    "--target": {"help": "where to store the output"},
    "--every": {"help": "keep running and look for input this often, as in '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
}
