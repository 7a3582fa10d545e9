"""Command-line interface: ``vetload <job> --source <tables> [options]``.

Each job's options are generated from its function's keyword-only parameters, so the two always stay in sync.
"""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from vetload.plans.extract.sales import with_stored_fact
from vetload.plans.extract.spec import AS_OF, ExtractSpec
from vetload.plans.wards.stays import IntensiveCareRule
from vetload.plans.workload.rules import RuleSet
from vetload.registry import Job, get_all_jobs
from vetload.session import build_session
from vetload.sources.database import DatabaseConfig, DatabaseTables
from vetload.sources.tables import CatalogTables, Source, open_tables

# Read database credentials from the environment to keep them out of process listings and logs.
CREDENTIAL_ENV_VARS = {"user": "VETLOAD_DB_USER", "password": "VETLOAD_DB_PASSWORD"}
# Parameters of these types are expanded into one CLI option per field.
OPTION_GROUPS = (ExtractSpec, IntensiveCareRule)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vetload").setLevel(logging.INFO)
    result_df = run(build_session(arguments.master), arguments)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vetload",
        description="Workload, billing and ward analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_common_options(subparser)
        for option, (hint, default) in _get_keyword_options(job).items():
            if hint in OPTION_GROUPS:
                for field, field_hint in get_type_hints(hint).items():
                    _add_option(subparser, field, field_hint, getattr(default, field))
            else:
                _add_option(subparser, option, hint, default)
    return parser


def run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the selected job with the parsed options."""
    options = {}
    for name, (hint, _) in _get_keyword_options(arguments.job).items():
        if hint in OPTION_GROUPS:
            options[name] = hint(
                *(getattr(arguments, field.name) for field in fields(hint))
            )
        elif hint == Source:
            options[name] = _create_source(spark, getattr(arguments, name), arguments)
        else:
            options[name] = getattr(arguments, name)
    source = _create_source(spark, arguments.source, arguments)
    if arguments.fact:
        source = with_stored_fact(
            open_tables(spark, source), spark.read.parquet(arguments.fact)
        )
    return arguments.job(spark, source, **options)


def moment(text: str) -> datetime:
    """Parse an ISO date, an ISO datetime or ``now``."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def window_end(text: str) -> datetime | None:
    """Parse like ``moment``, but return None for ``now`` so a streaming job's window advances with each batch."""
    return None if text == "now" else moment(text)


def _add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, catalog:NAMESPACE or a JDBC URL",
    )
    parser.add_argument(
        "--fact",
        metavar="FOLDER",
        help="for an analysis: a stored extract to start from",
    )
    parser.add_argument(
        "--table-queries",
        metavar="FILE",
        help="for a database: JSON with a SELECT per table",
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=DatabaseConfig.readers,
        help="for a database: connections per read",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the job's result as Parquet instead of showing it",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows of the result to show",
    )


def _get_keyword_options(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return the type hint and default value of each keyword-only parameter."""
    hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: (hints[param.name], param.default)
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(parser: ArgumentParser, name: str, hint: Any, default: Any) -> None:
    converters = {
        datetime: moment,
        date: date.fromisoformat,
        RuleSet: RuleSet.from_file,
    }
    # For hints like ``str | None`` or ``Sequence[str]``, the first type argument determines how values are parsed.
    value_type = next(iter(get_args(hint)), hint)
    if hint is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(hint) is Literal:
        kwargs = {"choices": get_args(hint)}
    else:
        is_sequence = get_origin(hint) in (Sequence, tuple)
        kwargs = {
            "type": converters.get(value_type, value_type),
            "nargs": "*" if is_sequence else None,
        }

    if name == "end" and default in (AS_OF, None):
        # CLI users expect current data, not the fixed window that a direct function call defaults to.
        default, kwargs["type"] = "now", moment if hint is datetime else window_end
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {
            "default": default,
            "help": "a JSON rule book" if hint is RuleSet else "default: %(default)s",
        }
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _create_source(spark: SparkSession, location: str, arguments: Namespace) -> Source:
    if location.startswith("catalog:"):
        return CatalogTables(spark, location.removeprefix("catalog:"))
    if not location.startswith("jdbc:"):
        return location
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    queries = (
        json.loads(Path(arguments.table_queries).read_text(encoding="utf-8"))
        if arguments.table_queries
        else {}
    )
    return DatabaseTables(
        spark, DatabaseConfig(location, credentials, readers=arguments.readers), queries
    )
