"""Command-line interface with one subcommand per job and the job's keyword arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.ml import classification
from pyspark.sql import DataFrame

from txnrisk.models.boosting import TreeParams
from txnrisk.plans import (
    end_to_end,
    estimates,
    evaluation,
    exports,
    features,
    from_features,
    history,
    loading,
    policy,
    profiling,
    quality,
    report,
    sampling,
    scoring,
    segments,
    steps,
    training,
)
from txnrisk.session import get_session
from txnrisk.sources.database import Database
from txnrisk.sources.layouts import layouts_from_json
from txnrisk.streaming import scores, transactions
from txnrisk.streaming.runner import Pace

JOB_MODULES = (
    *(
        loading,
        exports,
        quality,
        features,
        history,
        sampling,
        profiling,
        segments,
        estimates,
    ),
    *(
        evaluation,
        policy,
        training,
        scoring,
        from_features,
        end_to_end,
        report,
        transactions,
        scores,
        steps,
    ),
)

_DIR_ARG_HELP = {
    "data_dir": "the folder of the source tables",
    "features_dir": "a folder with a published feature table",
}


def _classifiers(text: str) -> dict[str, classification.Classifier]:
    """Build MLlib classifiers from JSON mapping class names to params, e.g. ``{"LinearSVC": {"regParam": 1}}``."""
    get_session()
    return {
        name: getattr(classification, name)(**params)
        for name, params in json.loads(text).items()
    }


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARG_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "str | int": {"type": lambda text: int(text) if text.isdigit() else text},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[float]": {"nargs": "+", "type": float},
    "Sequence[Layout]": {
        "type": lambda path: layouts_from_json(Path(path).read_text()),
        "metavar": "JSON_FILE",
    },
    "TreeParams": {
        "type": lambda text: TreeParams(**json.loads(text)),
        "metavar": "JSON",
    },
    "Mapping[str, Classifier]": {"type": _classifiers, "metavar": "JSON"},
    "Pace": {"type": lambda text: Pace(**json.loads(text)), "metavar": "JSON"},
    "Database": {"type": Database, "metavar": "JDBC_URL"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a session and an input directory and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__)[:2]
        in (["spark", dir_arg] for dir_arg in _DIR_ARG_HELP)
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Transaction-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _, dir_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name, help=_DIR_ARG_HELP[dir_param.name])
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in params:
            arg_options = _ARG_OPTIONS_BY_TYPE[param.annotation.removesuffix(" | None")]
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                **arg_options,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("result")
    result_df = job(get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)
