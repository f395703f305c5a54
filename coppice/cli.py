"""Run a job from the command line: `python -m coppice <job> ...`, or the same arguments after `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from coppice.config import PRESETS, Environment
from coppice.errors import JobError, NotFoundError
from coppice.jobs.deployment import run_deployment_job
from coppice.jobs.features import FEATURES, run_feature_job
from coppice.jobs.outcome_retraining import run_outcome_retraining
from coppice.jobs.retraining import run_retraining, train_for_environment
from coppice.jobs.scoring import run_scoring_job
from coppice.jobs.upserts import run_refresh_job
from coppice.jobs.validation import run_validation_job
from coppice.session import build_session
from coppice.sources.manifests import read_manifest_files
from coppice.sources.tables import read_environments, read_table, stream_table
from coppice.sources.warehouse import Warehouse
from coppice.streaming.changes import start_feature_upserts
from coppice.streaming.manifests import start_manifest_loading
from coppice.streaming.scoring import RESPONSES, start_scoring

log = logging.getLogger("coppice")

_OPTIONS = {
    "--manifests": {
        "required": True,
        "help": "a CSV file, a folder of them or a glob pattern",
    },
    "--data-dir": {"required": True, "help": "the folder of the input tables"},
    "--run-id": {
        "help": "names the run, so that it can be resumed; retrain finds a stopped run by itself"
    },
    "--version": {
        "help": "a model version to use instead of the pin, the Champion or the newest"
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '30 seconds'"
    },
}

# Job name -> (description, options in addition to the environment).
_BATCH_JOBS = {
    "features": ("load manifests and build the feature table", ["--manifests"]),
    "train": ("tune a forest on the feature table and register it", ["--run-id"]),
    "validate": ("gate the newest version and make it Champion if it passes", []),
    "retrain": (
        "features, train and validate in one resumable run",
        ["--manifests", "--run-id"],
    ),
    "relearn": (
        "retrain with requests whose outcomes are known, and deploy on a pass",
        ["--data-dir", "--run-id"],
    ),
    "deploy": ("point the environment's endpoint at a version", ["--version"]),
    "score": ("replace the predictions table", ["--version"]),
    "refresh": (
        "merge passenger_changes into features and predictions",
        ["--data-dir"],
    ),
    "load": (
        "append the stream of manifest_lines to the feature table",
        ["--data-dir", "--every"],
    ),
    "correct": (
        "merge the stream of passenger_changes into the feature table",
        ["--data-dir", "--every"],
    ),
    "serve": ("answer the stream of scoring_requests", ["--data-dir", "--every"]),
}

# Job name -> (source table, function that starts the stream, target table).
_STREAMING_JOBS = {
    "load": ("manifest_lines", start_manifest_loading, FEATURES),
    "correct": ("passenger_changes", start_feature_upserts, FEATURES),
    "serve": ("scoring_requests", start_scoring, RESPONSES),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return the exit code: 1 if a model fails validation or a required resource is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        if args.job == "report":
            _run_and_output(spark, args)
        else:
            _run_job(spark, _resolve_environment(spark, args), args).show(
                truncate=False
            )
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coppice", description="Train, gate and serve a survival model on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (description, options) in _BATCH_JOBS.items():
        job = subparsers.add_parser(name, help=description, description=description)
        job.add_argument(
            "environment", help=f"{', '.join(PRESETS)}, or a name from --config-dir"
        )
        job.add_argument(
            "--config-dir",
            help="a folder with an environments table, to use instead of the presets",
        )
        for option in options:
            job.add_argument(option, **_OPTIONS[option])
    report = subparsers.add_parser(
        "report", help="run a ready-made query from coppice.plans"
    )
    report.add_argument("query", help="module and function, such as history.roc_curve")
    report.add_argument("--data-dir", **_OPTIONS["--data-dir"])
    report.add_argument(
        "--output",
        help="a new folder to write the result to, instead of showing its first rows",
    )
    return parser


def _resolve_environment(spark: SparkSession, args: argparse.Namespace) -> Environment:
    presets = {name: Environment.preset(name) for name in PRESETS}
    environments = (
        read_environments(spark, args.config_dir) if args.config_dir else presets
    )
    if args.environment not in environments:
        raise NotFoundError(
            f"There is no environment {args.environment!r}; choose from {', '.join(environments)}."
        )
    return environments[args.environment]


def _run_job(
    spark: SparkSession, env: Environment, args: argparse.Namespace
) -> DataFrame:
    match args.job:
        case "features":
            return run_feature_job(
                spark, env.schema_name, read_manifest_files(spark, args.manifests)
            )
        case "train":
            return train_for_environment(spark, env, args.run_id)
        case "validate":
            return run_validation_job(spark, env)
        case "retrain":
            return run_retraining(
                spark, env, read_manifest_files(spark, args.manifests), args.run_id
            )
        case "relearn":
            inputs = (
                read_table(spark, args.data_dir, table)
                for table in ("scoring_requests", "request_outcomes")
            )
            return run_outcome_retraining(spark, env, *inputs, run_id=args.run_id)
        case "deploy":
            return run_deployment_job(spark, env, args.version)
        case "score":
            return run_scoring_job(spark, env, args.version)
        case "refresh":
            return run_refresh_job(
                spark, env, read_table(spark, args.data_dir, "passenger_changes")
            )
        case _:
            warehouse = Warehouse(spark, env.schema_name)
            source, start_stream, target = _STREAMING_JOBS[args.job]
            start_stream(
                stream_table(spark, args.data_dir, source), warehouse, every=args.every
            ).awaitTermination()
            return warehouse.load_table(target)


def _run_and_output(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, function_name = args.query.rpartition(".")
    try:
        query = getattr(import_module(f"coppice.plans.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise NotFoundError(
            f"There is no query {args.query!r} in coppice.plans."
        ) from None
    result = query(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
