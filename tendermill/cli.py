"""Clean, load, check and report on public procurement records with Spark."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.catalog import all_queries
from tendermill.errors import TendermillError
from tendermill.functions.amounts import AMOUNT_LIMIT
from tendermill.operators.cleaning import CleaningRules
from tendermill.operators.constraints import require_constraints
from tendermill.operators.dimensions import validate_member_mappings, unmapped_members
from tendermill.operators.measures import MEASURES, evaluate_measures
from tendermill.operators.star import DIMENSION_ATTRIBUTES, StarSchema
from tendermill.plans import clean_export, incremental, maintenance
from tendermill.plans.check_warehouse import check_warehouse
from tendermill.plans.create_warehouse import create_warehouse
from tendermill.plans.explore_export import explore_export
from tendermill.plans.full_refresh import STAGES, FullRefresh, count_rows_by_outcome
from tendermill.plans.lineage import record_lineage
from tendermill.plans.load_database import load_database, verify_database
from tendermill.plans.load_staging import load_staging
from tendermill.plans.refresh_star import refresh_star
from tendermill.reports.dashboard import CORE_MEASURES
from tendermill.schema import FACT_COLUMNS, STAGING_TABLE
from tendermill.session import build_session
from tendermill.sources.dataset import Dataset
from tendermill.sources.jdbc import URL_VARIABLE, Database
from tendermill.sources.warehouse import Warehouse
from tendermill.streaming.arriving_files import FileIngestionJob
from tendermill.streaming.clean_updates import UpdateCleaningJob
from tendermill.streaming.job import FILES_PER_BATCH
from tendermill.streaming.live_star import StarUpsertJob
from tendermill.streaming.monitors import (
    DailyActivityJob,
    DeliveryQuality,
    UnmappedMembers,
)
from tendermill.streaming.status_totals import StatusTotals

STREAM_JOBS = {
    "arriving-files": FileIngestionJob,
    "clean-updates": UpdateCleaningJob,
    "live-star": StarUpsertJob,
    "status-totals": StatusTotals,
    "daily-activity": DailyActivityJob,
    "delivery-quality": DeliveryQuality,
    "unmapped-members": UnmappedMembers,
}
ATTRIBUTES = (*FACT_COLUMNS, *DIMENSION_ATTRIBUTES)

Argument = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], object]

_commands: dict[str, tuple[Command, Sequence[Argument]]] = {}


def _build_argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def _build_flag(name: str, description: str) -> Argument:
    return _build_argument(name, description, action="store_true")


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return decorator


WAREHOUSE_ARG = _build_argument("warehouse", "folder of the warehouse")
EXPORT_ARG = _build_argument("export", "source CSV file or folder, or a .parquet table")
FEED_ARG = _build_argument("feed", "change feed, as Parquet")
APPEND_ARG = _build_flag("--append", "add to the table instead of replacing its rows")
STRICT_ARG = _build_flag(
    "--strict", "stop at faulty rows instead of quarantining or reporting them"
)
CLEANING_RULE_ARGS = (
    _build_argument(
        "--amount-limit",
        "remove amounts from this size",
        type=float,
        default=AMOUNT_LIMIT,
    ),
    _build_argument(
        "--date-format",
        "a further layout, such as dd/MM/yyyy",
        action="append",
        default=[],
    ),
)
SAVE_ARG = _build_argument(
    "--save", "write the whole result to this new Parquet folder, not the screen"
)


def _rules(args: Namespace) -> CleaningRules:
    return CleaningRules(args.amount_limit, tuple(args.date_format))


@_register_command(
    "clean",
    _build_argument("export", "source CSV file or folder"),
    _build_argument("output", "cleaned CSV folder to replace"),
    _build_argument(
        "--quarantine", "folder of a table for the records that are left out"
    ),
    *CLEANING_RULE_ARGS,
)
def _clean(spark, args):
    """Clean source CSV files and write the result as CSV."""
    return clean_export.clean_export(
        spark, args.export, args.output, _rules(args), args.quarantine
    )


@_register_command(
    "sample",
    EXPORT_ARG,
    _build_argument("output", "CSV folder to replace"),
    _build_argument(
        "--size", "number of rows", type=int, default=clean_export.SAMPLE_ROWS
    ),
    _build_argument(
        "--seed", "picks the sample", type=int, default=clean_export.SAMPLE_SEED
    ),
)
def _sample(spark, args):
    """Write a reproducible sample of the export for test runs."""
    clean_export.write_sample(spark, args.export, args.output, args.size, args.seed)


@_register_command(
    "explore",
    EXPORT_ARG,
    _build_argument("output", "folder for the report's tables"),
    _build_argument("--sample", "explored instead if the export is absent"),
    _build_argument("--cleaned", "cleaned CSV folder to compare with a fresh cleaning"),
    _build_flag("--strict", "fail if an integrity check or that comparison fails"),
    *CLEANING_RULE_ARGS,
)
def _explore(spark, args):
    """Profile the export, audit its cleaning and report the executive KPIs."""
    paths = (args.export, args.output, args.sample, args.cleaned)
    return explore_export(spark, *paths, _rules(args), args.strict)


@_register_command(
    "create-warehouse",
    WAREHOUSE_ARG,
    _build_argument("--database", "catalog database of the tables"),
)
def _create_warehouse(spark, args):
    """Recreate the staging, dimension and fact tables as empty tables."""
    return create_warehouse(Warehouse(spark, args.warehouse), args.database)


@_register_command(
    "register",
    WAREHOUSE_ARG,
    _build_argument("database", "catalog database, created if absent"),
)
def _register_tables(spark, args):
    """Register warehouse tables in the catalog for SQL clients; later jobs keep them in sync."""
    Warehouse(spark, args.warehouse).register(args.database)


@_register_command(
    "load-staging",
    WAREHOUSE_ARG,
    _build_argument("cleaned", "cleaned CSV folder"),
    APPEND_ARG,
    STRICT_ARG,
)
def _load_staging(spark, args):
    """Load cleaned CSV files into staging."""
    return load_staging(
        Warehouse(spark, args.warehouse), args.cleaned, args.append, args.strict
    )


@_register_command(
    "load-database",
    WAREHOUSE_ARG,
    _build_argument("table", "existing table of the database"),
    _build_argument("--url", f"JDBC URL; by default ${URL_VARIABLE}"),
    _build_argument(
        "--connections", "connections to open at once", type=int, default=8
    ),
    _build_flag(
        "--verify", "then read the table back and fail unless it equals staging"
    ),
    APPEND_ARG,
)
def _load_database(spark, args):
    """Copy staging into a table in an external relational database."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database.from_environment(args.url, args.connections)
    quarantine = warehouse.table("quarantine_database")
    report = load_database(
        warehouse[STAGING_TABLE], database, args.table, quarantine, args.append
    )
    if args.verify:
        verify_database(warehouse[STAGING_TABLE], database, args.table)
    return report


@_register_command(
    "refresh-star",
    WAREHOUSE_ARG,
    STRICT_ARG,
    _build_argument(
        "--collation", "merge members that are equal under it, such as UNICODE_CI_RTRIM"
    ),
)
def _refresh_star(spark, args):
    """Rebuild the dimension and fact tables from staging."""
    return refresh_star(Warehouse(spark, args.warehouse), args.strict, args.collation)


@_register_command("check", WAREHOUSE_ARG, STRICT_ARG)
def _check(spark, args):
    """Run data quality checks on the star schema and save the results."""
    warehouse = Warehouse(spark, args.warehouse)
    reports = check_warehouse(warehouse)
    if args.strict:
        require_constraints(warehouse)
        validate_member_mappings(unmapped_members(warehouse[STAGING_TABLE], warehouse))
    return reports


@_register_command(
    "full-refresh",
    WAREHOUSE_ARG,
    EXPORT_ARG,
    _build_argument(
        "--run-id", "name of the run; give that of a stopped run to resume it"
    ),
    _build_argument(
        "--stop-after", "last stage to do", choices=STAGES, default=STAGES[-1]
    ),
    *CLEANING_RULE_ARGS,
)
def _full_refresh(spark, args):
    """Run every stage from the source export to a validated star schema."""
    warehouse = Warehouse(spark, args.warehouse, args.run_id)
    export = clean_export.Export.open(spark, args.export)
    return FullRefresh(warehouse, export, _rules(args)).run(args.stop_after)


@_register_command("account", WAREHOUSE_ARG)
def _show_row_reconciliation(spark, args):
    """Show source row counts by outcome and reason for the last full refresh."""
    return count_rows_by_outcome(Warehouse(spark, args.warehouse)).orderBy(
        F.desc("records")
    )


@_register_command("apply-changes", WAREHOUSE_ARG, FEED_ARG, *CLEANING_RULE_ARGS)
def _apply_changes(spark, args):
    """Apply the change feed to the staging, dimension and fact tables."""
    feed = spark.read.parquet(args.feed)
    return incremental.apply_changes(
        Warehouse(spark, args.warehouse), feed, _rules(args)
    )


@_register_command("upsert-staging", WAREHOUSE_ARG, FEED_ARG, *CLEANING_RULE_ARGS)
def _upsert_staging(spark, args):
    """Upsert the latest version of each process from the change feed into staging."""
    feed = spark.read.parquet(args.feed)
    return incremental.upsert_staging(
        Warehouse(spark, args.warehouse), feed, _rules(args)
    )


@_register_command("upsert-dimensions", WAREHOUSE_ARG)
def _upsert_dimensions(spark, args):
    """Upsert dimension members from staging, preserving their surrogate keys."""
    members = incremental.upsert_dimensions(Warehouse(spark, args.warehouse))
    return members.where(F.col("action") != "unchanged")


@_register_command("merge-fact", WAREHOUSE_ARG)
def _merge_fact(spark, args):
    """Replace the fact rows for processes present in staging."""
    return incremental.merge_fact(Warehouse(spark, args.warehouse))


@_register_command(
    "reload-year", WAREHOUSE_ARG, _build_argument("year", "publication year", type=int)
)
def _reload_year(spark, args):
    """Reload one year of the fact table from staging."""
    return incremental.reload_year(Warehouse(spark, args.warehouse), args.year)


@_register_command("undo-append", WAREHOUSE_ARG)
def _deduplicate_staging(spark, args):
    """Remove duplicate rows from staging."""
    maintenance.undo_repeated_append(Warehouse(spark, args.warehouse))


@_register_command("restore-grain", WAREHOUSE_ARG)
def _deduplicate_fact(spark, args):
    """Deduplicate the fact table, keeping the most recently loaded row per process."""
    return maintenance.restore_grain(Warehouse(spark, args.warehouse))


@_register_command(
    "compact",
    WAREHOUSE_ARG,
    _build_argument("table", "name of a table in the warehouse"),
)
def _compact(spark, args):
    """Compact a table's small files and list the directories it no longer references."""
    return "\n".join(maintenance.compact(Warehouse(spark, args.warehouse), args.table))


@_register_command(
    "lineage",
    WAREHOUSE_ARG,
    _build_argument("--export", "also look the rows up in this one"),
    SAVE_ARG,
)
def _record_lineage(spark, args):
    """Record the lineage of each warehouse column and measure."""
    export = clean_export.read_export(spark, args.export) if args.export else None
    return record_lineage(Warehouse(spark, args.warehouse), export)


def _parse_filter(text: str) -> tuple[str, str]:
    attribute, separator, value = text.partition("=")
    if attribute not in ATTRIBUTES or not separator:
        raise argparse.ArgumentTypeError(
            f"expected ATTRIBUTE=VALUE with one of {ATTRIBUTES}"
        )
    return attribute, value


@_register_command(
    "measures",
    WAREHOUSE_ARG,
    _build_argument(
        "--show", "measures", nargs="+", choices=MEASURES, default=CORE_MEASURES
    ),
    _build_argument(
        "--by", "attributes to group by", nargs="+", choices=ATTRIBUTES, default=[]
    ),
    _build_argument(
        "--where",
        "allowed values, as ATTRIBUTE=VALUE",
        nargs="+",
        type=_parse_filter,
        default=[],
    ),
    SAVE_ARG,
)
def _evaluate_measures(spark, args):
    """Evaluate dashboard measures with the given grouping and filters."""
    filters: dict[str, list[str]] = {}
    for attribute, value in args.where:
        filters.setdefault(attribute, []).append(value)
    measures = evaluate_measures(
        StarSchema(Dataset(spark, args.warehouse)), args.show, args.by, filters
    )
    return measures.orderBy(*args.by) if args.by else measures


@_register_command(
    "stream",
    _build_argument("job", "streaming job", choices=STREAM_JOBS),
    WAREHOUSE_ARG,
    _build_argument(
        "folder", "where Parquet files of the change feed, or source CSV files, arrive"
    ),
    _build_argument(
        "--interval", "keep running, looking for files this often, such as '1 minute'"
    ),
    _build_argument(
        "--files-per-batch", "bounds a batch", type=int, default=FILES_PER_BATCH
    ),
    *CLEANING_RULE_ARGS,
)
def _run_stream(spark, args):
    """Process files that have arrived since the streaming job last ran."""
    job = STREAM_JOBS[args.job](Warehouse(spark, args.warehouse), _rules(args))
    if args.interval:
        return job.start(
            args.folder, args.files_per_batch, args.interval
        ).awaitTermination()
    return job.catch_up(args.folder, args.files_per_batch)


@_register_command(
    "query",
    _build_argument(
        "name", "see the command queries", choices=all_queries(), metavar="name"
    ),
    _build_argument(
        "dataset",
        "folder of <table>.parquet files, or a warehouse; it is never changed",
    ),
    SAVE_ARG,
)
def _query(spark, args):
    """Run a named report, model or trial job on a dataset."""
    return all_queries()[args.name](spark, args.dataset)


@_register_command("queries")
def _list_queries(spark, args):
    """List the named queries and what each returns."""
    return {
        name: query.__doc__.splitlines()[0]
        for name, query in sorted(all_queries().items())
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tendermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for arg_name, options in arguments:
            subparser.add_argument(arg_name, **options)
    return parser


def _show(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif isinstance(result, dict):
        for name, value in result.items():
            print(f"{name}:", end="\n" if isinstance(value, DataFrame) else " ")
            _show(value)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job rejects its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tendermill").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (TendermillError, FileNotFoundError, FileExistsError) as error:
        print(f"tendermill: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)
    return 0
