"""Run a query or job of formsift on Parquet tables, or on raw CSV exports and workbooks."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from formsift.plans import (
    answers,
    bayes,
    comparison,
    evaluation,
    features,
    forest,
    ingest,
    keywords,
    network,
    profiles,
    sampling,
    streams,
    studies,
    tuning,
)
from formsift.session import get_session
from formsift.sources.inputs import FileInputs
from formsift.sources.outputs import resolve_output, scratch_scope

_JOB_MODULES = (
    ingest,
    answers,
    keywords,
    profiles,
    features,
    sampling,
    bayes,
    forest,
    network,
    tuning,
    evaluation,
    comparison,
    studies,
    streams,
)

_PATH_OPTIONS = {
    "data": "folder of Parquet tables",
    "responses": "CSV files to use as the responses",
    "exports": "CSV files to audit, load or classify",
    "workbooks": "keyword workbook, or a folder of them",
    "stop_words": "text file with a stop word on each line",
    "output": "folder for what the job stores, and for its progress if it can be resumed",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs, keyed by name: every public function defined in the plan modules."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job's parameters and their defaults, excluding ``spark`` and the path options."""
    parameters = inspect.signature(job).parameters.items()
    return {
        name: parameter.default
        for name, parameter in parameters
        if name not in ("spark", *_PATH_OPTIONS)
    }


def _value(text: str) -> object:
    """Parse a Python literal such as a number, list, dict, boolean or None, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("formsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for path_option, help_text in _PATH_OPTIONS.items():
            subparser.add_argument(
                _to_cli_flag(path_option), metavar="PATH", help=help_text
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for parameter, default in _get_job_parameters(job).items():
            if default is inspect.Parameter.empty:
                subparser.add_argument(_to_cli_flag(parameter), required=True)
                continue
            # Expand a named tuple config into one flag per field, e.g. --epochs 50.
            options = (
                default._asdict()
                if hasattr(default, "_asdict")
                else {parameter: default}
            )
            for option, value in options.items():
                subparser.add_argument(
                    _to_cli_flag(option),
                    type=_value,
                    default=value,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options["job"]]
    output = options["output"]
    job_kwargs = {
        name: (
            default._make(map(options.get, default._fields))
            if hasattr(default, "_asdict")
            else options[name]
        )
        for name, default in _get_job_parameters(job).items()
    }
    spark = get_session(f"formsift {options['job']}")
    with scratch_scope(spark):
        data = FileInputs(
            spark,
            **{path_option: options[path_option] for path_option in _PATH_OPTIONS},
        )
        if "output" in inspect.signature(job).parameters:
            result = job(spark, data, output=output, **job_kwargs)
        elif output:
            result = resolve_output(spark, output).write(
                "result", job(spark, data, **job_kwargs)
            )
        else:
            result = job(spark, data, **job_kwargs)
        result.show(options["show"], truncate=60)
