"""The command line: `python -m duecard COMMAND ...`, or `spark-submit duecard/__main__.py COMMAND ...`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.desk import closing, direct, effects, holds, jobs, journal
from duecard.desk.decisions import JOURNAL
from duecard.functions.sql import register_spanish_sql
from duecard.loading import branches, inserts, integrity, quarantine, script, statements
from duecard.operators.keyed import row_counts
from duecard.policy import DEFAULT_POLICY, Policy
from duecard.publishing import extracts, seed, summaries
from duecard.registry import named_queries
from duecard.schema import TABLES
from duecard.session import build_session
from duecard.sources import layout, spanish
from duecard.sources.library import read_table
from duecard.sources.warehouse import Replace, Snapshot, Warehouse, open_library
from duecard.streaming import circulation, intake
from duecard.streaming.runner import read_feed
from duecard.upkeep import archive, consolidation, history, recovery, rollover

# Each streaming job with the feeds that it takes, in order.
_STREAMING_JOBS = {
    "desk": (intake.serve_requests, ["desk_requests"]),
    "journal": (intake.serve_journal_calls, ["desk_journal"]),
    "desk-traffic": (intake.track_desk_traffic, ["desk_requests"]),
    "import-validation": (intake.validate_imports, ["import_rows"]),
    "late-fines": (circulation.raise_late_fines, ["loan_returns"]),
    "copy-status": (circulation.track_copy_status, ["loans", "loan_returns"]),
    "member-standing": (
        circulation.track_member_standing,
        ["loans", "loan_returns", "fines"],
    ),
    "overdue-loans": (circulation.track_overdue_loans, ["loans", "loan_returns"]),
    "top-titles": (circulation.track_top_titles, ["loans"]),
}

_PATH_ARG_HELP = {
    "library": "a warehouse, or a folder with one NAME.parquet per table",
    "inputs": "the folder with desk_requests, desk_journal, import_rows or recovered_rows, each as NAME.parquet",
    "script": "the folder with the SQL files of a seed script",
    "export": "the folder with one NAME.csv per table",
    "rows": "Parquet files with the table's columns, except its generated key",
    "warehouse": "the warehouse to write to",
    "landing": "the folder with one subfolder of arriving Parquet files per table",
    "output": "a folder that does not exist yet",
}


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write them all."""
    query = named_queries()[args.name]
    _write_or_show(
        query(spark, args.library, **_filter_supported_kwargs(query, as_of=args.as_of)),
        args.output,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the tables and account functions, by their English or Spanish names."""
    register_spanish_sql(spark, open_library(spark, args.library))
    _write_or_show(spark.sql(args.statement), args.output)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from a folder of stored tables, without copying them."""
    _report(Warehouse(spark, args.warehouse).adopt(args.library).latest(), TABLES)


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Build a library from the CSV export of a database with Spanish table and column names."""
    read = partial(spanish.read_csv_export, spark, args.export)
    _report(spanish.import_database(Warehouse(spark, args.warehouse), read), TABLES)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Build a library from staged lines, statement by statement or else line by line."""
    load = (
        quarantine.load_with_quarantine
        if args.quarantine
        else statements.load_statements
    )
    loaded = load(
        Warehouse(spark, args.warehouse), read_table(spark, args.inputs, "import_rows")
    )
    _report(loaded, loaded.tables)


def _import_seed(spark: SparkSession, args: Namespace) -> None:
    """Build a library from a SQL seed script with English or Spanish names."""
    script.load_script(Warehouse(spark, args.warehouse), args.script).table(
        statements.ROW_COUNTS
    ).show()


def _merge_branch(spark: SparkSession, args: Namespace) -> None:
    """Merge a branch's staged dump into the library."""
    staged = read_table(spark, args.inputs, "import_rows")
    _report(
        branches.merge_branch(Warehouse(spark, args.warehouse), staged, args.branch),
        TABLES,
    )


def _upsert_members(spark: SparkSession, args: Namespace) -> None:
    """Update or add the staged members by email."""
    merged = inserts.upsert_members(
        Warehouse(spark, args.warehouse), read_table(spark, args.inputs, "import_rows")
    )
    merged.table(inserts.MEMBER_CHANGES).groupBy("action").count().show()


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Add rows to one table under its constraints, giving them new ids. No lending rule applies."""
    rows = spark.read.parquet(args.rows)
    policy = _build_policy(args) if args.effects else None
    inserted = inserts.insert_rows(
        Warehouse(spark, args.warehouse), args.name, rows, args.order, policy
    )
    _report(inserted, [args.name, inserts.REFUSED_INSERTS])
    inserted.table(inserts.REFUSED_INSERTS).groupBy("constraint_name").count().show(
        truncate=False
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Answer the desk requests that have not been answered yet."""
    requests = read_table(spark, args.inputs, "desk_requests")
    if args.kind:
        requests = requests.filter(F.col("kind").isin(args.kind))
    served = jobs.apply_requests(
        Warehouse(spark, args.warehouse), requests, _build_policy(args)
    )
    _show_outcome_counts(JOURNAL.read(served))


def _serve_journal(spark: SparkSession, args: Namespace) -> None:
    """Answer the open calls of a log whose returns and payments may quote its own earlier calls."""
    warehouse = Warehouse(spark, args.warehouse)
    calls = read_table(spark, args.inputs, "desk_journal")
    _show_outcome_counts(
        journal.RECEIPTS.read(
            journal.serve_journal(
                warehouse, calls, _build_policy(args), not args.rolling
            )
        )
    )


def _close_months(spark: SparkSession, args: Namespace) -> None:
    """Archive the settled loans and serve the journal month by month, resuming after the last closed one."""
    warehouse = Warehouse(spark, args.warehouse)
    calls = read_table(spark, args.inputs, "desk_journal")
    closed = rollover.close_months(warehouse, calls, args.through, _build_policy(args))
    print(f"last closed month: {rollover.last_closed_month(closed)}")


def _fill_reservations(spark: SparkSession, args: Namespace) -> None:
    """Assign available copies to the waiting reservations, and publish the list to fetch from the shelves."""
    library = open_library(spark, args.library)
    target = Warehouse(spark, args.warehouse)
    _show_outcome_counts(
        holds.HOLDS.read(holds.fill_reservations(library, target, _build_policy(args)))
    )


def _record(spark: SparkSession, args: Namespace) -> None:
    """Record loans, reservations and returns that have happened, with their effects. No lending rule applies."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_table(spark, args.inputs, "desk_requests")
    _show_outcome_counts(
        direct.DIRECT_JOURNAL.read(
            direct.insert_requests(warehouse, requests, _build_policy(args))
        )
    )


def _close_days(spark: SparkSession, args: Namespace) -> None:
    """Close the business days of the desk log, resuming after the last closed one."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_table(spark, args.inputs, "desk_requests")
    closed = closing.close_days(
        warehouse,
        requests,
        args.through,
        _build_policy(args),
        fixed_horizon=not args.rolling,
    )
    closing.LEDGER.read(closed).orderBy(F.desc("business_day")).show()
    if late := closing.get_late_requests(closed, requests).count():
        print(
            f"{late} requests came after their day was closed; answer them with the command serve"
        )


def _rebuild_status(spark: SparkSession, args: Namespace) -> None:
    """Set every copy's status from the open loans."""
    snapshot = Warehouse(spark, args.warehouse).latest()
    rebuilt = snapshot.commit(
        {"copies": Replace(effects.rebuild_copy_status(snapshot.library))}
    )
    rebuilt.library.copies.groupBy("status").count().show()


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Put rows salvaged from a backup back into the library, and set aside those that break a constraint."""
    restored = recovery.restore_rows(
        Warehouse(spark, args.warehouse),
        read_table(spark, args.inputs, "recovered_rows"),
    )
    _show_outcome_counts(restored.table(recovery.OUTCOMES))


def _list_violations(spark: SparkSession, args: Namespace) -> None:
    """Publish every stored row that breaks a declared constraint, with its values."""
    published = integrity.publish_violations(
        open_library(spark, args.library), Warehouse(spark, args.warehouse)
    )
    integrity.VIOLATIONS.read(published).groupBy("rule").count().orderBy("rule").show()


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Fold duplicate members and books into one record each."""
    consolidated = consolidation.consolidate(Warehouse(spark, args.warehouse))
    consolidation.CHANGE_LOG.read(consolidated).groupBy("table_name").count().show()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move the loans that were settled before a day to the archive, with their returns and fines."""
    archived = archive.archive_settled(Warehouse(spark, args.warehouse), args.before)
    _report(
        archived,
        [*archive.ARCHIVES, *(table.name for table in archive.ARCHIVES.values())],
    )


def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Bring the dated history of the copies' status up to date."""
    updated = history.update_status_history(
        open_library(spark, args.library), Warehouse(spark, args.warehouse)
    )
    _report(updated, [history.STATUS_HISTORY.name])


def _export_seed(spark: SparkSession, args: Namespace) -> None:
    """Export the library as SQL insert statements, and print the folder that holds them."""
    exported = seed.export_seed(
        open_library(spark, args.library), Warehouse(spark, args.warehouse)
    )
    exported.table(seed.SEED_COUNTS).show()
    print(seed.script_folder(exported))


def _arrange(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the library that is bucketed, partitioned and indexed for reports and lookups."""
    layout.write_bucketed_library(
        open_library(spark, args.library), args.output, args.buckets
    )


def _publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten circulation reports."""
    library = open_library(spark, args.library)
    target = Warehouse(spark, args.warehouse)
    published = extracts.publish_reports(library, target, args.as_of)
    _report(published, published.tables)


def _publish_facts(spark: SparkSession, args: Namespace) -> None:
    """Publish the wide loan table, or rewrite some months of it."""
    published = extracts.publish_facts(
        open_library(spark, args.library), Warehouse(spark, args.warehouse), args.month
    )
    _report(published, [extracts.FACTS])


def _export_catalog(spark: SparkSession, args: Namespace) -> None:
    """Export the public catalog as JSON lines."""
    extracts.export_catalog(open_library(spark, args.library), args.output)


def _refresh_summaries(spark: SparkSession, args: Namespace) -> None:
    """Bring the monthly loans per book and the sketches of readers up to date."""
    library = open_library(spark, args.library)
    target = Warehouse(spark, args.warehouse)
    summaries.refresh_monthly_book_loans(library, target)
    refreshed = summaries.publish_reader_sketches(library, target, args.since)
    _report(refreshed, refreshed.tables)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed, or with --every keep it running."""
    job, feeds = _STREAMING_JOBS[args.name]
    extras = {"policy": _build_policy(args), "fixed_horizon": not args.rolling}
    if args.library:
        extras["current_library"] = partial(open_library, spark, args.library)
    elif "current_library" in signature(job).parameters:
        raise SystemExit(f"the {args.name} stream needs --library")
    streams = (read_feed(spark, args.landing, feed, args.max_files) for feed in feeds)
    writer = job(
        Warehouse(spark, args.warehouse),
        *streams,
        **_filter_supported_kwargs(job, **extras),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _show(spark: SparkSession, args: Namespace) -> None:
    """List a warehouse's tables with their sizes, or show or write out one of them."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = (
        warehouse.latest() if args.version is None else warehouse.snapshot(args.version)
    )
    if not snapshot.tables:
        raise SystemExit(f"nothing has been published in {args.warehouse}")
    if args.table is None:
        print(f"version {snapshot.version}")
        _report(snapshot, snapshot.tables)
    elif args.table in snapshot.tables:
        _write_or_show(snapshot.table(args.table), args.output)
    else:
        raise SystemExit(
            f"no table {args.table}; there are: {', '.join(snapshot.tables)}"
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables as one plain Parquet folder each, and print where those are."""
    compacted = Warehouse(spark, args.warehouse).compact(*args.table)
    for name in args.table:
        print(name, *compacted.folders(name))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _report(snapshot: Snapshot, names: Iterable[str]) -> None:
    tables = {
        name: snapshot.library.table(name) if name in TABLES else snapshot.table(name)
        for name in names
    }
    row_counts(tables).show(len(tables), truncate=False)


def _show_outcome_counts(rows: DataFrame) -> None:
    rows.groupBy("outcome").count().orderBy("outcome").show()


def _build_policy(args: Namespace) -> Policy:
    return Policy(args.max_open_loans, args.daily_fine)


def _filter_supported_kwargs(
    function: Callable, **arguments: object
) -> dict[str, object]:
    return {
        name: value
        for name, value in arguments.items()
        if name in signature(function).parameters
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duecard", description="Spark jobs for a lending network."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    rolling = {
        "action": "store_true",
        "help": "let returns and payments reach the loans and fines of earlier batches",
    }

    def command(
        run: Callable, *folders: str, names: Iterable[str] = (), policy: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        if names:
            sub.add_argument(
                "name", choices=list(names), metavar="name", help="one of: %(choices)s"
            )
        for folder in folders:
            sub.add_argument(folder, help=_PATH_ARG_HELP[folder.lstrip("-")])
        if policy:
            sub.add_argument(
                "--max-open-loans", type=int, default=DEFAULT_POLICY.max_open_loans
            )
            sub.add_argument(
                "--daily-fine", type=Decimal, default=DEFAULT_POLICY.daily_fine
            )
        return sub

    command(_query, "library", "--output", names=named_queries()).add_argument(
        "--as-of", default=date.today(), **day
    )
    command(_sql, "library", "--output").add_argument("statement")
    command(_adopt, "library", "warehouse")
    command(_import_csv, "export", "warehouse")
    command(_load, "inputs", "warehouse").add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of failing their statements",
    )
    command(_import_seed, "script", "warehouse")
    command(_merge_branch, "inputs", "warehouse").add_argument(
        "--branch", required=True, help="a name for this dump"
    )
    command(_upsert_members, "inputs", "warehouse")
    insert = command(_insert, "rows", "warehouse", names=TABLES, policy=True)
    insert.add_argument(
        "--effects",
        action="store_true",
        help="let loans and returns move copies and raise fines",
    )
    insert.add_argument(
        "--order", required=True, help="a unique column that orders the rows"
    )
    command(_serve, "inputs", "warehouse", policy=True).add_argument(
        "--kind", action="append", help="only this kind"
    )
    close = command(_close_days, "inputs", "warehouse", policy=True)
    close.add_argument("--through", **day)
    close.add_argument("--rolling", **rolling)
    command(_serve_journal, "inputs", "warehouse", policy=True).add_argument(
        "--rolling", **rolling
    )
    command(_close_months, "inputs", "warehouse", policy=True).add_argument(
        "--through", **day
    )
    command(_fill_reservations, "library", "warehouse", policy=True)
    command(_record, "inputs", "warehouse", policy=True)
    command(_rebuild_status, "warehouse")
    command(_restore, "inputs", "warehouse")
    command(_list_violations, "library", "warehouse")
    command(_consolidate, "warehouse")
    command(_archive, "warehouse").add_argument("--before", required=True, **day)
    command(_update_history, "library", "warehouse")
    command(_export_seed, "library", "warehouse")
    command(_arrange, "library", "output").add_argument(
        "--buckets", type=int, help="default: grows with the loans"
    )
    command(_publish_reports, "library", "warehouse").add_argument(
        "--as-of", default=date.today(), **day
    )
    command(_publish_facts, "library", "warehouse").add_argument(
        "--month", action="append", default=[], **day
    )
    command(_export_catalog, "library", "output")
    command(_refresh_summaries, "library", "warehouse").add_argument(
        "--since", help="keep older sketches", **day
    )
    stream = command(
        _stream, "landing", "warehouse", "--library", names=_STREAMING_JOBS, policy=True
    )
    stream.add_argument("--every", metavar="INTERVAL", help="such as '1 minute'")
    stream.add_argument(
        "--max-files", type=int, help="the most files per feed and batch"
    )
    stream.add_argument("--rolling", **rolling)
    show = command(_show, "warehouse", "--output")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--version", type=int, help="an earlier version instead of the latest"
    )
    command(_compact, "warehouse").add_argument("table", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("duecard").setLevel(logging.INFO)
        args.run(build_session(), args)
        return
    for name, query in named_queries().items():
        print(f"{name:32}{query.__doc__}")
