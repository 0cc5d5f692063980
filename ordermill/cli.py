"""The command line. A command exits with 1 if the data fails its test, so that a scheduler notices."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ordermill.operators.check_suite import (
    check_summary,
    failed_checks,
    find_violations,
)
from ordermill.operators.models import Models
from ordermill.operators.profiling import profile_snapshot
from ordermill.plans import audit, build, load, refresh, reports
from ordermill.plans.warehouse import Warehouse
from ordermill.queries import (
    analytics,
    learning,
    loading,
    modelling,
    profiles,
    quality,
    streams,
    updates,
)
from ordermill.queries.inputs import read_deliveries
from ordermill.session import build_session
from ordermill.sources.csv_folder import read_delivery
from ordermill.sources.csv_records import Deliveries
from ordermill.sources.store import TableStore

QUERY_MODULES = (
    loading,
    modelling,
    quality,
    profiles,
    updates,
    streams,
    analytics,
    learning,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """All ready-made queries by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return args.run(args)


def _load(args: argparse.Namespace) -> int:
    """Validate CSV files and make them the raw table."""
    outcome = load.load_snapshot(
        args.source, _get_warehouse(args), args.validate_only, args.load_id
    )
    report = outcome.report.first()
    _show_results(
        {
            "files": outcome.files.drop("file_id").orderBy(
                col("verdict") == "ok", "file_name"
            )
        },
        args,
    )
    print(json.dumps(report.asDict()))
    return int(report.status == "rejected")


def _refresh(args: argparse.Namespace) -> int:
    """Load, rebuild and test. The marts are replaced only if every check passes."""
    warehouse = _get_warehouse(args)
    served = refresh.refresh_warehouse(_get_deliveries(args), warehouse)
    findings = warehouse.audit.current()
    shown = {
        "loads": findings.read("loads").select(
            "load_id", "status", "files", "bad_files", "source_rows"
        )
    }
    if refresh.CHECK_RESULTS in findings:
        shown["failed checks"] = findings.read(refresh.CHECK_RESULTS).filter(
            col("status") == "fail"
        )
    _show_results({**shown, "weekly view": served}, args)
    return int(not refresh.is_latest_load_published(warehouse))


def _audit(args: argparse.Namespace) -> int:
    """Load deliveries, and keep the rows behind each one's failed checks. The marts stay as they are."""
    failures = audit.audit_check_failures(_get_deliveries(args), _get_warehouse(args))
    _show_results(
        {
            audit.CHECK_FAILURES: failures.orderBy(
                desc("load_id"), "relation", "check_name"
            )
        },
        args,
    )
    return 0


def _control(args: argparse.Namespace) -> int:
    """Write the control profile of a CSV file or folder, without loading it."""
    profile = audit.profile_delivery(
        args.source, TableStore(_get_session(), args.target), args.week
    )
    _show_results(profile, args)
    return int(
        {
            row.verdict
            for row in profile[audit.CONTROL_FILES]
            .select("verdict")
            .distinct()
            .collect()
        }
        != {"ok"}
    )


def _build(args: argparse.Namespace) -> int:
    """Rebuild all models from the raw table, whatever the checks would say."""
    _show_results({"models": build.materialize_marts(_get_warehouse(args))}, args)
    return 0


def _check(args: argparse.Namespace) -> int:
    """Run the 65 data checks on the raw table and the stored marts, or those it would give if there are none."""
    warehouse = _get_warehouse(args)
    models = (
        Models(warehouse.raw_orders())
        if warehouse.marts.is_empty()
        else warehouse.models()
    )
    summary = check_summary(models)
    if args.failures:
        find_violations(models, failed_checks(summary)).write.parquet(args.failures)
    results = summary.collect()
    for result in sorted(
        results, key=lambda result: (result.status == "fail", *result)
    ):
        print(
            f"{result.status}  {result.relation}.{result.column_name}  {result.check_name}  {result.failures}"
        )
    failed = sum(result.status == "fail" for result in results)
    print(f"{len(results) - failed} passed, {failed} failed")
    return int(failed > 0)


def _profile(args: argparse.Namespace) -> int:
    """Explore the raw table, and take its control figures."""
    warehouse = _get_warehouse(args)
    raw = warehouse.raw_orders()
    _show_results(
        reports.publish_source_profiles(
            raw, warehouse.audit, profile_snapshot=profile_snapshot(raw)
        ),
        args,
    )
    return 0


def _verify(args: argparse.Namespace) -> int:
    """Run the acceptance reports on the stored marts."""
    _show_results(
        reports.publish_acceptance_reports(_get_warehouse(args), args.week), args
    )
    return 0


def _query(args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of input tables."""
    query = named_queries()[args.name]
    if args.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores nothing of its own; use --output to keep its result"
        )
    result = query(
        _get_session(),
        args.data_dir,
        **({"target": args.target} if args.target else {}),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_results({args.name: result}, args)
    return 0


def _list(_: argparse.Namespace) -> int:
    """Name and describe the ready-made queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[argparse.Namespace], int]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, raw=None)
        return added

    loader, refresher, auditor, controller, builder, checker, profiler, verifier = map(
        command, (_load, _refresh, _audit, _control, _build, _check, _profile, _verify)
    )
    runner = command(_query)
    command(_list)

    for added in (loader, refresher, auditor, controller):
        added.add_argument("source", help="a CSV file, or a folder of them")
    for added in (loader, refresher, auditor):
        added.add_argument(
            "--load-id",
            type=int,
            default=0,
            help="the number that reports know this load by",
        )
    for added in (loader, refresher, auditor, builder, checker, profiler, verifier):
        added.add_argument("warehouse", help="the warehouse's folder")
        added.add_argument(
            "--prefix",
            default="",
            help="put before the names of the catalog namespaces",
        )
    for added in (builder, checker, profiler, verifier):
        added.add_argument(
            "--raw",
            help="a Parquet snapshot to use instead of the warehouse's raw table",
        )
    for added in (
        loader,
        refresher,
        auditor,
        controller,
        builder,
        profiler,
        verifier,
        runner,
    ):
        added.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows of a result to print",
        )
    loader.add_argument(
        "--validate-only",
        action="store_true",
        help="judge the files and change nothing",
    )
    for added in (refresher, auditor):
        landed = "the source holds snapshot_loads and snapshot_files, not CSV files"
        added.add_argument("--landing-tables", action="store_true", help=landed)
    for added in (controller, verifier):
        added.add_argument(
            "--week",
            type=date.fromisoformat,
            required=True,
            help="a day of the week to show in full",
        )
    controller.add_argument("target", help="the folder that keeps the profile")
    checker.add_argument(
        "--failures",
        metavar="FOLDER",
        help="a new folder to write every offending row to",
    )
    runner.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="see the command 'list'",
    )
    runner.add_argument("data_dir", help="the folder that holds the input tables")
    runner.add_argument("--target", help="where a query that stores tables keeps them")
    runner.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_deliveries(args: argparse.Namespace) -> Deliveries:
    if args.landing_tables:
        return read_deliveries(_get_session(), args.source)
    return read_delivery(_get_session(), args.source, args.load_id)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), args.warehouse, args.prefix, args.raw)


def _show_results(results: Mapping[str, DataFrame], args: argparse.Namespace) -> None:
    for title, rows in results.items():
        print(title)
        rows.show(args.show, truncate=False)
