"""Command-line interface. See `python -m backsight --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backsight import catalog, clock
from backsight.plans.sales.snapshot_table import SnapshotTable
from backsight.plans.sales.snapshots import SnapshotRules
from backsight.plans.shopfloor.maintenance import (
    audit_drift,
    compact_versions,
    restate_site_metrics,
    open_restated_table,
)
from backsight.plans.shopfloor.metrics import ACCOUNT_KEY, SITE_KEY
from backsight.plans.shopfloor.refresh import (
    STAGES,
    MetricsStore,
    RefreshRules,
    describe_run,
    refresh_metrics,
)
from backsight.plans.shopfloor.separate_sources import (
    SEPARATE_SOURCES,
    load_separate_sources,
)
from backsight.session import build_session
from backsight.sources.scratch import discarding_staged
from backsight.sources.warehouse import Warehouse, get_table_location

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with the source tables, or catalog:<database>",
    },
    "--target": {"required": True, "help": "folder of the stored tables"},
    "--inbox": {
        "required": True,
        "help": "folder in which new files arrive, with one subfolder per table",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "run time (default: now, in UTC); repeat it to resume a run",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: print the first rows)"
    },
    "--stages": {
        "nargs": "+",
        "choices": list(STAGES),
        "default": list(STAGES),
        "help": "the tables to refresh",
    },
    "--namespace": {"help": "catalog namespace in which the tables are kept as views"},
    "--model-path": {"help": "new folder for the fitted model"},
    "--earlier-runs": {
        "nargs": "+",
        "type": datetime.fromisoformat,
        "default": [],
        "help": "runs to replay first",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
    "--null-accounts-match": {
        "action": "store_true",
        "help": "don't store unmapped sites' history again",
    },
    "--rolling-lag": {
        "type": int,
        "default": RefreshRules.rolling_lag,
        "help": "months between compared years",
    },
    "--half-open": {
        "action": "store_true",
        "help": "on the day of a change, report the newer value",
    },
    "--sequence-by": {
        "choices": ["opportunity_name", "opportunity_id"],
        "default": SnapshotRules.sequence_by,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, report in sorted(catalog.reports().items()):
            print(f"{name}: {_summary(report)}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    with discarding_staged(spark):
        options.run(spark, options)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single report."""
    report = catalog.reports()[options.name]
    run_at = options.run_at
    report_params = inspect.signature(report).parameters
    time_args = {
        "run_at": run_at,
        "run_date": run_at.date(),
        "run_times": [*options.earlier_runs, run_at],
    }
    location_args = {
        name: value
        for name in ("target", "model_path", "namespace")
        if (value := getattr(options, name))
    }
    if unsupported := location_args.keys() - report_params.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}.")
    _write_or_show(
        report(
            spark,
            options.data,
            **location_args,
            **{name: time_args[name] for name in time_args.keys() & report_params},
        ),
        options,
    )


def _refresh_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the site, growth and rolling tables, or a subset of them."""
    rules = RefreshRules(
        null_accounts_match=options.null_accounts_match, rolling_lag=options.rolling_lag
    )
    store = MetricsStore(spark, options.target, rules, options.namespace)
    stages = [refresh for table, refresh in STAGES.items() if table in options.stages]
    if not options.data and options.stages != ["rolling_yoy"]:
        raise SystemExit("Only the rolling table can be refreshed without --data.")
    refresh_metrics(
        Warehouse(spark, options.data) if options.data else {},
        store,
        options.run_at,
        stages,
    )
    describe_run(store, options.run_at).show()


def _load_separate_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the site table from the shop-floor system's eleven source tables."""
    locations = {
        name: get_table_location(options.data, name) for name in SEPARATE_SOURCES
    }
    load_separate_sources(spark, locations, options.target, options.run_at)


def _audit_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare closed months in the stored site table against the sources (read-only)."""
    site_table = MetricsStore(spark, options.target).site_metrics
    _write_or_show(
        audit_drift(Warehouse(spark, options.data), site_table, options.run_at), options
    )


def _refresh_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the sales snapshot table."""
    rules = SnapshotRules(half_open=options.half_open, sequence_by=options.sequence_by)
    table = SnapshotTable(spark, options.target, rules, options.namespace)
    table.refresh(Warehouse(spark, options.data), options.run_at)


def _restate_site_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the restated site table, applying late-arriving activity to closed months."""
    table = open_restated_table(spark, options.target, options.namespace)
    restate_site_metrics(Warehouse(spark, options.data), table, options.run_at)


def _compact_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move superseded versions from the site and growth tables to their archives."""
    store = MetricsStore(spark, options.target, namespace=options.namespace)
    compact_versions(store.site_metrics, store.site_archive, SITE_KEY)
    compact_versions(store.account_growth, store.growth_archive, ACCOUNT_KEY)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = catalog.stream_jobs()[options.name](
        spark, Warehouse(spark, options.data), options.target
    )
    job.start(options.inbox, options.interval).awaitTermination()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="backsight")
    parser.add_argument(
        "--master", help="Spark master (default: as submitted, or local)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        help="Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(
        name: str, handler: Callable, *flags: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_summary(handler))
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        for flag in optional:
            subparser.add_argument(flag, **OPTIONS[flag] | {"required": False})
        subparser.set_defaults(run=handler, run_at=clock.now())
        return subparser

    location_flags = ["--output", "--target", "--model-path", "--namespace"]
    report_parser = add_command(
        "report",
        _run_report,
        "--data",
        "--run-at",
        "--earlier-runs",
        optional=location_flags,
    )
    report_parser.add_argument(
        "name",
        choices=sorted(catalog.reports()),
        metavar="name",
        help="a name that `list` shows",
    )
    optional_flags = [
        "--data",
        "--stages",
        "--namespace",
        "--null-accounts-match",
        "--rolling-lag",
    ]
    add_command(
        "refresh-metrics",
        _refresh_metrics,
        "--target",
        "--run-at",
        optional=optional_flags,
    )
    add_command(
        "load-separate-sources",
        _load_separate_sources,
        "--data",
        "--target",
        "--run-at",
    )
    add_command(
        "audit-drift", _audit_drift, "--data", "--target", "--run-at", "--output"
    )
    optional_flags = ["--namespace", "--half-open", "--sequence-by"]
    add_command(
        "refresh-snapshots",
        _refresh_snapshots,
        "--data",
        "--target",
        "--run-at",
        optional=optional_flags,
    )
    add_command(
        "restate-site-metrics",
        _restate_site_metrics,
        "--data",
        "--target",
        "--run-at",
        "--namespace",
    )
    add_command("compact-metrics", _compact_metrics, "--target", "--namespace")
    stream_parser = add_command(
        "stream", _stream, "--data", "--inbox", "--target", "--interval"
    )
    stream_parser.add_argument("name", choices=sorted(catalog.stream_jobs()))
    return parser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
