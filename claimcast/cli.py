"""Command-line interface. The master, memory and other Spark settings come from the environment."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from claimcast.functions.draws import SEED
from claimcast.models import tuning
from claimcast.plans.exploration import explore
from claimcast.plans.loading import ClaimStore
from claimcast.plans.preparation import (
    PreparationConfig,
    prepare_claims,
    write_prepared,
)
from claimcast.plans.scoring import load_model, score_claims
from claimcast.plans.training import run_training
from claimcast.schema import CLAIM_FEED_SCHEMA
from claimcast.sources.lines import read_lines
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import read_claims
from claimcast.streaming.runtime import read_feed
from claimcast.streaming.scoring import score_messages

_SEARCH_SPACES = {
    "linear": tuning.LINEAR_SEARCH,
    "linear-penalties": tuning.PENALTY_SEARCH,
    "gbt": tuning.BOOSTING_SEARCH,
    "gbt-quick": tuning.QUICK_BOOSTING_SEARCH,
    "rf": tuning.FOREST_SEARCH,
    "rf-quick": tuning.QUICK_FOREST_SEARCH,
}
_CLAIMS_HELP = "headed CSV or Parquet"
_OUTPUT_HELP = "a folder that does not exist yet"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(
        SparkSession.builder.appName(f"claimcast {args.command}").getOrCreate(), args
    )


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview labelled claims and summarise their loss."""
    explore(spark, args.labelled, multi_line=args.multi_line).show()


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, split and encode both inputs, and store their feature vectors."""
    write_prepared(
        prepare_claims(
            spark, args.labelled, args.unlabelled, _build_preparation_config(args)
        ),
        args.output,
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune a model, report on it and predict the loss of the unlabelled claims."""
    report = run_training(
        spark,
        args.labelled,
        args.unlabelled,
        args.output,
        replace(_SEARCH_SPACES[args.model], partitions=args.partitions),
        _build_preparation_config(args),
        single_file=not args.many_files,
        model_dir=args.model_dir,
        workflow_dir=args.workflow_dir,
        journal_dir=args.journal_dir,
    ).report
    report.show(report.count(), truncate=False)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score claims with the model in service."""
    score_claims(
        read_claims(spark, args.claims, args.multi_line),
        load_model(ModelRegistry(spark, args.model_dir).load()),
        args.output,
        single_file=args.single_file,
        fail_on_unscorable=args.fail_on_unscorable,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the delivered CSV files that a store does not hold yet."""
    store = ClaimStore(spark, args.store)
    while store.load(read_lines(spark, args.deliveries, skip=store.manifest())):
        pass
    store.manifest().groupBy().sum().show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a feed of claims with the model in service, each message once."""
    model = load_model(ModelRegistry(spark, args.model_dir).load())
    job = score_messages(
        read_feed(spark, args.feed, CLAIM_FEED_SCHEMA), model, args.folder
    )
    job.start(args.interval).awaitTermination()


def _build_preparation_config(args: argparse.Namespace) -> PreparationConfig:
    fractions = args.train_fraction, args.test_fraction
    return PreparationConfig(*fractions, seed=args.seed, multi_line=args.multi_line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimcast", description="Predict the cost of claims."
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted CSV fields",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("explore", _run_explore).add_argument("labelled", help=_CLAIMS_HELP)

    _add_input_arguments(add_command("prepare", _run_prepare))

    train = add_command("train", _run_train)
    train.add_argument("model", choices=_SEARCH_SPACES)
    _add_input_arguments(train)
    train.add_argument("--model-dir", help="put the winner in service in this folder")
    train.add_argument(
        "--workflow-dir", help="also save it there as a stock Spark ML workflow"
    )
    train.add_argument(
        "--partitions", type=int, help="that trees learn from; by default, by size"
    )
    train.add_argument(
        "--journal-dir", help="keep finished fits here, to resume after a stop"
    )
    train.add_argument(
        "--many-files", action="store_true", help="write predictions in parallel"
    )

    score = add_command("score", _run_score)
    score.add_argument("model_dir")
    score.add_argument("claims", help=_CLAIMS_HELP)
    score.add_argument("output", help=_OUTPUT_HELP)
    score.add_argument("--single-file", action="store_true")
    score.add_argument("--fail-on-unscorable", action="store_true")

    load = add_command("load", _run_load)
    load.add_argument("deliveries", help="a folder of CSV files")
    load.add_argument("store")

    stream = add_command("stream", _run_stream)
    stream.add_argument("model_dir")
    stream.add_argument(
        "feed", help="a folder that Parquet files of messages arrive in"
    )
    stream.add_argument(
        "folder", help="for the predictions, the quarantine and the progress"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("labelled", help=_CLAIMS_HELP)
    parser.add_argument("unlabelled", help=_CLAIMS_HELP)
    parser.add_argument("output", help=_OUTPUT_HELP)
    parser.add_argument("--train-fraction", type=float, default=1.0)
    parser.add_argument("--test-fraction", type=float, default=1.0)
    parser.add_argument(
        "--seed", type=int, default=SEED, help="of the samples and the split"
    )
