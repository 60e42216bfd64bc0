"""Command-line interface: ``python -m wordwing JOB ARGUMENTS``.

Each job's arguments and help text are generated from its signature and docstring. Parameters
without a default become positional arguments, and the rest become options.
"""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordwing.jobs import (
    bitmap_index,
    connections,
    editable_index,
    flights,
    index,
    index_upkeep,
    journal,
    lookups,
    models,
    retrieval,
    store,
    text_mining,
    words,
)
from wordwing.operators.scans import Condition, Scan
from wordwing.session import build_session
from wordwing.sources.outputs import publish_table
from wordwing.streaming import events
from wordwing.streaming import flights as flight_streams
from wordwing.streaming import text as text_streams


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a ready-made query, such as delays.worst_routes, on a folder of the standard tables."""
    module_name, _, function_name = name.rpartition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"wordwing.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise ValueError(
            f"there is no query {name!r}; give it as MODULE.FUNCTION"
        ) from None
    return query_fn(spark, data_dir)


JOBS = (
    query,
    words.count_words,
    words.count_words_by_initial,
    words.estimate_vocabulary,
    index.validate_dump,
    index.count_documents,
    index.write_posting_text,
    index.build_index,
    index.count_then_index,
    index.build_full_index,
    index.answer_searches,
    index.reindex,
    editable_index.create_index,
    editable_index.apply_edits,
    editable_index.read_index,
    editable_index.read_postings,
    editable_index.rank_searches,
    editable_index.search_edited_dump,
    retrieval.expand_searches,
    retrieval.compare_rankings,
    index_upkeep.describe_index,
    index_upkeep.compact_index,
    index_upkeep.verify_index,
    index_upkeep.repair_index,
    bitmap_index.build_bitmap_index,
    bitmap_index.match_expressions,
    bitmap_index.match_wildcards,
    text_mining.write_snippets,
    text_mining.find_term_sets,
    text_mining.space_out_dump,
    flights.validate_files,
    flights.load_typed,
    flights.carrier_monthly_report,
    flights.keep_current_records,
    flights.sort_by_carrier,
    connections.two_leg_delay,
    connections.two_leg_delay_between,
    connections.export_first_legs,
    store.import_store,
    store.replace_store,
    store.upsert_store,
    store.checked_load,
    store.scan_store,
    store.export_scans,
    store.store_monthly_report,
    store.unpack_store,
    store.log_changes,
    store.record_history,
    store.reconcile_report,
    store.refresh_totals,
    lookups.cluster_store,
    lookups.get_rows,
    lookups.look_up_records,
    lookups.scan_prefixes,
    lookups.look_up_departures,
    journal.load_files,
    journal.list_loaded_files,
    journal.undo_files,
    models.predict_late_arrivals,
    models.learn_connection_risk,
    models.find_delay_shifts,
    models.classify_topics,
    models.reduce_dimensions,
    models.cluster_documents,
    models.discover_topics,
    text_streams.follow_word_counts,
    text_streams.follow_index,
    text_streams.follow_edits,
    text_streams.follow_alerts,
    text_streams.follow_search_trends,
    flight_streams.follow_carrier_months,
    flight_streams.follow_two_leg_totals,
    flight_streams.follow_airport_windows,
    flight_streams.follow_store,
    events.follow_event_pairs,
    text_streams.read_word_counts,
    text_streams.read_followed_index,
    text_streams.read_alerts,
    text_streams.read_search_trends,
    flight_streams.read_carrier_months,
    flight_streams.read_two_leg_totals,
    flight_streams.read_airport_windows,
    flight_streams.read_late_reports,
    flight_streams.read_followed_store,
    events.read_event_pairs,
    events.read_late_events,
)


def _conditions(text: str) -> list[Condition]:
    return [Condition(*parts) for parts in json.loads(text)]


def _scans(text: str) -> dict[str, Scan]:
    return {
        name: Scan(
            [Condition(*parts) for parts in scan.get("conditions", ())], scan["fields"]
        )
        for name, scan in json.loads(text).items()
    }


CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    Sequence[Condition]: _conditions,
    Mapping[str, Scan]: _scans,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    converter = CONVERTERS.get(arg_type, str)
    if default is inspect.Parameter.empty:
        parser.add_argument(
            name, type=converter, nargs="+" if get_origin(arg_type) is tuple else None
        )
    elif is_dataclass(arg_type):
        for field in fields(arg_type):
            _add_argument(parser, field.name, field.type, getattr(default, field.name))
    elif get_origin(arg_type) is tuple:
        parser.add_argument(
            flag, type=get_args(arg_type)[0], nargs="*", default=default
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _get_argument_value(args: argparse.Namespace, name: str, arg_type: type) -> object:
    if is_dataclass(arg_type):
        return arg_type(
            *(
                _get_argument_value(args, field.name, field.type)
                for field in fields(arg_type)
            )
        )
    value = getattr(args, name)
    return tuple(value) if get_origin(arg_type) is tuple else value


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="wordwing")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="save the result as Parquet; else it is previewed",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wordwing").setLevel(logging.INFO)
    spark = build_session(f"wordwing {args.job.__name__}", args.master)
    job_args = [
        _get_argument_value(args, p.name, p.annotation)
        for p in _get_job_parameters(args.job)
    ]
    try:
        result = args.job(spark, *job_args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.save:
            publish_table(result, args.save)
        else:
            result.show(truncate=60)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"wordwing: {error}\n")
