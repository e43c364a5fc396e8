"""Train, score and run jobs from the command line."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slopefit.errors import SlopefitError
from slopefit.jobs import JOBS
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.plans.inputs import FEATURES
from slopefit.plans.recovery import recover_model
from slopefit.plans.scoring import score_table
from slopefit.plans.training import train_table
from slopefit.session import build_session
from slopefit.sources.synthetic import HIDDEN_WEIGHTS, random_matrix
from slopefit.sources.tables import create_dataframe

_MAX_DISPLAY_ROWS = 40


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _demo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    features_df = random_matrix(spark, options.rows, len(options.weights))
    return recover_model(features_df, features_df.drop("id").columns, options.weights)


def _recover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return recover_model(
        spark.read.parquet(options.input), options.features, options.weights
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    params = dict(options.set)
    if "optimizer" in params:
        estimator = GradientDescentRegression(**params)
    else:
        estimator = GradientDescentRegression.converging(**params)
    model, summary, num_quarantined = train_table(
        spark,
        options.input,
        options.model,
        options.quarantine,
        options.features,
        estimator,
    )
    print(
        f"{summary.numInstances} rows used, {num_quarantined} quarantined; loss {summary.loss:.6g} "
        f"after {summary.totalIterations} steps ({summary.stopReason})"
    )
    terms = zip([*options.features, "intercept"], model.terms)
    return create_dataframe(spark, terms, "term string, coefficient double")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return score_table(spark, options.model, options.input, options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = JOBS[options.job](spark, options.data_dir, **dict(options.set))
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _add_settings_argument(parser: argparse.ArgumentParser, help_text: str) -> None:
    parser.add_argument(
        "--set",
        type=_parse_setting,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slopefit", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log every step of descent"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=None)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    _add_settings_argument(
        run_parser, "the job's keyword arguments, such as steps or output_dir"
    )
    run_parser.set_defaults(action=_run)

    demo_parser = subparsers.add_parser(
        "demo", help="hide a model in a random matrix and recover it"
    )
    demo_parser.add_argument("--rows", type=int, default=100_000)
    demo_parser.add_argument("--weights", type=float, nargs="+", default=HIDDEN_WEIGHTS)
    demo_parser.set_defaults(action=_demo)

    recover_parser = subparsers.add_parser(
        "recover", help="hide a model in a Parquet table and recover it"
    )
    recover_parser.add_argument("input")
    recover_parser.add_argument("--features", nargs="+", default=FEATURES)
    recover_parser.add_argument(
        "--weights", type=float, nargs="+", default=HIDDEN_WEIGHTS
    )
    recover_parser.set_defaults(action=_recover)

    train_parser = subparsers.add_parser(
        "train", help="train on a Parquet table and save the model"
    )
    train_parser.add_argument("input")
    train_parser.add_argument("model", help="a new folder for the model")
    train_parser.add_argument(
        "quarantine", help="a folder for the rows that can't be used"
    )
    train_parser.add_argument("--features", nargs="+", default=FEATURES)
    _add_settings_argument(
        train_parser,
        "estimator parameters; without an optimizer, training runs to the minimum",
    )
    train_parser.set_defaults(action=_train)

    score_parser = subparsers.add_parser(
        "score", help="score a Parquet table of requests"
    )
    score_parser.add_argument("model")
    score_parser.add_argument("input")
    score_parser.add_argument("output")
    score_parser.set_defaults(action=_score)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in sorted(JOBS.items()):
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slopefit").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(spark, options).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (SlopefitError, FileExistsError) as error:
        raise SystemExit(f"slopefit: {error}") from error
