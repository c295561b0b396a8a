"""CLI that exposes each job in `plans` and `streaming` as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from agelens.plans import (
    apps,
    evaluation,
    features,
    ingestion,
    prediction,
    serving,
    users,
)
from agelens.session import build_session
from agelens.streaming import scoring, usage
from agelens.workspace import remove_scratch_space

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    prediction, serving, features, evaluation, ingestion, users, apps, usage, scoring
)

_PARAMETER_HELP = {
    "result_dir": "folder for what the job saves; give the same one again to replace, resume or update it",
    "model_dir": "folder of a saved age model",
    "round_limit": "most boosting rounds (default: the preset's own limit)",
    "settings": "JSON object that changes fold_cnt, seed or boosting settings, such as learning_rate and max_leaves",
    "versions": "JSON list with an object of settings for each version to train (default: stumps, then a full model)",
    "version": "number of a saved version, from 1 (default: the newest complete one)",
    "preset": "plain, standardized or audience",
    "delivery": "name of the delivery (default: derived from its files)",
    "interval": "keep looking for new files this often, such as '5 minutes' (default: stop when none are left)",
    "seed": "seed of the shuffle",
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="agelens", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "data_dir",
            help="folder with the input tables, as <table>.parquet or <table>.csv",
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(get_args(parameter.annotation) or [parameter.annotation])[0],
                default=parameter.default,
                # Require result_dir because scratch space is deleted when the command exits.
                required=parameter.default is parameter.empty
                or parameter.name == "result_dir",
                help=_PARAMETER_HELP[parameter.name],
            )
        subparser.add_argument(
            "--output",
            help="new Parquet folder for the returned table (default: print a preview)",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine (default: as spark-submit says)",
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.run
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("agelens").setLevel(logging.INFO)
    with build_session(args.local_cores) as spark:
        try:
            run_job(spark, args)
        finally:
            remove_scratch_space(spark)
