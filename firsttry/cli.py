"""Audit, profile and model the step logs of a tutoring system."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firsttry.plans import (
    end_to_end,
    features,
    filling,
    logs,
    modelling,
    refresh,
    reporting,
)
from firsttry.queries.index import QUERIES
from firsttry.sources.logs import read_steps
from firsttry.sources.outputs import MissingOutputError, OutputFolder
from firsttry.streaming.ingest import DeduplicatedSteps, IngestedFiles
from firsttry.streaming.monitors import DurationHistogram, RangeJumpMonitor, NullAudit
from firsttry.streaming.rates import DailyUnitRates, KeyRates, StudentRates
from firsttry.streaming.scoring import CompletedSteps, StreamedFeatures
from firsttry.streaming.sources import feed_stream, line_stream, step_stream
from firsttry.streaming.upserts import CurrentLog

# Each job parameter after ``spark`` becomes a CLI option of its subcommand.
JOBS = {
    "run-all": end_to_end.run_all,
    "ingest": logs.ingest,
    "load-by-header": logs.load_by_header,
    "deduplicate": logs.deduplicate,
    "export": logs.export,
    "audit": reporting.audit,
    "explore": reporting.explore,
    "profile": reporting.profile,
    "active-students": reporting.active_students,
    "build-features": features.build_features,
    "build-practice": features.build_practice,
    "build-rates": features.build_rates,
    "build-vocabularies": features.build_vocabularies,
    "extend-vocabularies": features.extend_vocabularies,
    "compare": modelling.compare,
    "predict": modelling.predict,
    "tune": modelling.tune,
    "search": modelling.search,
    "backtest": modelling.backtest,
    "complete": modelling.complete,
    "fill-files": filling.fill_files,
    "save-model": modelling.save_model,
    "retrain": refresh.retrain,
    "score-feed": modelling.score_feed,
}

# Maps each streaming table name to its class and source stream reader.
STREAMING_TABLES = {
    "ingest": (IngestedFiles, line_stream),
    "distinct-steps": (DeduplicatedSteps, feed_stream),
    "current-log": (CurrentLog, feed_stream),
    "key-rates": (KeyRates, feed_stream),
    "student-rates": (StudentRates, feed_stream),
    "daily-unit-rates": (DailyUnitRates, feed_stream),
    "null-audit": (NullAudit, feed_stream),
    "range-jumps": (RangeJumpMonitor, feed_stream),
    "duration-histogram": (DurationHistogram, feed_stream),
    "features": (StreamedFeatures, step_stream),
    "completed-steps": (CompletedSteps, step_stream),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("firsttry").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"firsttry {options.command}").getOrCreate()
    try:
        options.run(spark, options)
    except MissingOutputError as error:
        print(f"firsttry: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firsttry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=job.__doc__
        )
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        job_parser.set_defaults(run=_run_job)

    table_classes = {
        name: table_cls for name, (table_cls, _) in STREAMING_TABLES.items()
    }
    stream_parser = _add_subcommand(
        subparsers, "stream", "Keep a table current as files land.", table_classes
    )
    stream_parser.add_argument("--source", required=True)
    stream_parser.add_argument("--output", required=True)
    stream_parser.add_argument(
        "--train", help="a Parquet log to start from or fit on, on the first run"
    )
    stream_parser.add_argument(
        "--every", help="an interval such as '1 minute'; default: stop when done"
    )
    stream_parser.set_defaults(run=_run_stream)

    query_parser = _add_subcommand(
        subparsers, "query", "Run one query on a folder of Parquet tables.", QUERIES
    )
    query_parser.add_argument("--data", required=True)
    query_parser.add_argument(
        "--output", help="a folder for the whole result; default: show its start"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _add_subcommand(
    subparsers, name: str, description: str, choices: dict
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name,
        help=description,
        description=description,
        epilog="\n".join(
            f"{choice:30}{_get_docstring_summary(target)}"
            for choice, target in choices.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=choices, metavar="name", help="one of those listed below"
    )
    return subparser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    print(
        job(
            spark,
            *(
                getattr(options, parameter.name)
                for parameter in _get_job_parameters(job)
            ),
        ).path
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table_cls, read_stream = STREAMING_TABLES[options.name]
    table = table_cls(spark, options.output)
    if options.train:
        if not hasattr(table, "seed"):
            sys.exit(f"firsttry: the table {options.name} takes no --train.")
        table.seed(read_steps(spark, options.train))
    table.start(read_stream(spark, options.source), options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        with OutputFolder(spark, options.output).new_version() as version:
            version.write(options.name, result)
        print(version.path)
    else:
        result.show()


def _get_job_parameters(job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for required string(s), a flag, or optional integer(s)."""
    if parameter.default is parameter.empty:
        return {
            "required": True,
            "nargs": "+" if parameter.annotation == list[str] else None,
        }
    if parameter.annotation is bool:
        return {"action": "store_true"}
    is_list = isinstance(parameter.default, tuple)
    return {
        "type": int,
        "default": parameter.default,
        "nargs": "+" if is_list else None,
    }


def _get_docstring_summary(obj) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
