"""Ingest events, maintain the store, and publish or query its data."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from changeflow.catalog import ANALYSES, PLANS, STREAMS, get_doc_summary
from changeflow.jobs import loading, maintenance, snapshots
from changeflow.operators.filters import EPOCH_HOUR
from changeflow.operators.inspection import query_events
from changeflow.operators.reports import SCOPES
from changeflow.schemas import FEED_LINE_SCHEMA
from changeflow.session import build_session
from changeflow.sources.capture import stream_capture
from changeflow.sources.tables import stream_parquet
from changeflow.stores import counter_store, event_table
from changeflow.stores.event_table import (
    RETENTION_HOURS,
    read_partitioned_events,
    stored_events,
)
from changeflow.stores.store import Store
from changeflow.streaming.ingest import LIVE_RUN_LIMITS, IngestOptions, run_ingest
from changeflow.streaming.runner import RunLimits

_OPTIONS = {
    "store": {"help": "the store's folder"},
    "export": {"help": "a folder of exported Parquet tables"},
    "capture": {"help": "a folder of captured feed text"},
    "source": {"help": "a folder into which finished files are moved"},
    "output": {
        "help": "the store that takes the result; not one that an ingest is writing to"
    },
    "statement": {"help": "a SQL query over raw_events"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "see `list analyses`",
    },
    "stream": {"choices": STREAMS, "metavar": "stream", "help": "see `list streams`"},
    "plan": {"choices": PLANS, "metavar": "plan", "help": "see `list plans`"},
    "kind": {"choices": ("analyses", "streams", "plans")},
    "--as-of": {"type": datetime.fromisoformat, "help": "the clock, in ISO 8601 form"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "read no events before this time",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "read only events before this time",
    },
    "--retention-hours": {"type": float, "default": RETENTION_HOURS},
    "--format": {"choices": ("text", "parquet"), "default": "text"},
    "--seconds": {
        "type": float,
        "default": LIVE_RUN_LIMITS.seconds,
        "help": "how long to run",
    },
    "--drain": {"action": "store_true", "help": "stop when the waiting files are done"},
    "--files-per-batch": {"type": int},
    "--window-hours": {"type": float, "help": "how far back a time series goes"},
    "--limit": {"type": int, "help": "the length of the top lists"},
    "--user-type": {"help": "all, bot or human"},
    "--scopes": {"nargs": "+", "choices": SCOPES, "default": SCOPES},
    "--values": {"nargs": "+", "default": (), "help": "the text for each ? marker"},
    "--rows": {"type": int, "default": 200, "help": "how many rows to print"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
}

# Options forwarded as keyword arguments of the same name to the function a command runs.
_QUERY_OPTIONS = ("--as-of", "--window-hours", "--limit", "--user-type")

_STREAM_OPTIONS = ("--seconds", "--drain", "--files-per-batch", "--rows")

_COMMANDS: dict[Callable[[Namespace], None], tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[[Namespace], None]) -> Callable[[Namespace], None]:
        _COMMANDS[handler] = options
        return handler

    return register


def _open_store(root: str) -> Store:
    return Store(build_session(), root)


def _read_counters_and_boards(store: Store) -> tuple[DataFrame, DataFrame]:
    return counter_store.read_stored_counters(
        store
    ), counter_store.read_stored_leaderboards(store)


def _collect_query_options(args: Namespace, function: Callable) -> dict:
    """Return the provided query options as kwargs, exiting if `function` does not accept one."""
    names = (option.removeprefix("--").replace("-", "_") for option in _QUERY_OPTIONS)
    provided = {
        name: value for name in names if (value := getattr(args, name)) is not None
    }
    if unsupported := provided.keys() - inspect.signature(function).parameters:
        raise SystemExit(
            f"{function.__name__} does not take {', '.join(sorted(unsupported))}"
        )
    return provided


def _get_run_limits(args: Namespace) -> RunLimits:
    return RunLimits(seconds=None if args.drain else args.seconds)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _print_unused_folders(store: Store) -> None:
    print("no space was freed; these await removal:", *store.unused_folders(), sep="\n")


@_register_command("store")
def _setup(args: Namespace) -> None:
    """Create the event table if it does not exist."""
    print(
        "created"
        if event_table.create_event_table(_open_store(args.store))
        else "already set up"
    )


@_register_command("store", "export")
def _restore(args: Namespace) -> None:
    """Restore an export into an empty store."""
    maintenance.restore_export(_open_store(args.store), args.export)


@_register_command("store", "export")
def _export(args: Namespace) -> None:
    """Export the events, counters and leaderboards as plain Parquet tables."""
    maintenance.export(_open_store(args.store), args.export)


@_register_command(
    "store", "source", "--format", "--retention-hours", "--as-of", *_STREAM_OPTIONS
)
def _ingest(args: Namespace) -> None:
    """Prune expired data, ingest the feed until the deadline, and print the final report."""
    store = _open_store(args.store)
    spark = store.spark
    files_per_batch = args.files_per_batch
    if args.format == "text":
        lines = stream_capture(spark, args.source, files_per_batch)
    else:
        lines = stream_parquet(
            spark, args.source, FEED_LINE_SCHEMA, files_per_batch=files_per_batch
        )
    options = IngestOptions(retention_hours=args.retention_hours)
    limits = _get_run_limits(args)
    report = run_ingest(
        store, lines, options, limits, started_at=args.as_of, ended_at=args.as_of
    )
    _save_or_show(snapshots.sort_for_display(report), args)


@_register_command("stream", "store", "source", *_STREAM_OPTIONS)
def _follow(args: Namespace) -> None:
    """Stream a directory of Parquet files into one derived table in a dedicated store."""
    store, (job, schema) = _open_store(args.store), STREAMS[args.stream]
    stream_df = stream_parquet(
        store.spark, args.source, schema, files_per_batch=args.files_per_batch
    )
    _save_or_show(job(store, stream_df, _get_run_limits(args)), args)


@_register_command("store", "capture")
def _backfill(args: Namespace) -> None:
    """Load captured feed text into the event table in one batch."""
    loading.backfill_capture(_open_store(args.store), args.capture)


@_register_command("store", "--retention-hours", "--as-of")
def _prune(args: Namespace) -> None:
    """Delete expired events, minute counters and leaderboards, and week-old rejected lines."""
    store = _open_store(args.store)
    deleted_count = event_table.prune_events(store, args.retention_hours, args.as_of)
    counter_store.expire_entries(store, args.as_of)
    loading.prune_rejected(store, as_of=args.as_of)
    print(f"deleted {deleted_count} events")
    _print_unused_folders(store)


@_register_command("store")
def _rebuild_counters(args: Namespace) -> None:
    """Recompute the counters from the stored events, using event time."""
    store = _open_store(args.store)
    counter_store.rebuild_counters(store, stored_events(store))


@_register_command("store")
def _flush(args: Namespace) -> None:
    """Truncate the event table, the counters and the leaderboards."""
    store = _open_store(args.store)
    for result in maintenance.flush_stores(store):
        print(
            f"{result.store}: {result.rows_before} rows before, {result.rows_after} after"
        )
    _print_unused_folders(store)


@_register_command("store")
def _unused(args: Namespace) -> None:
    """List directories no longer referenced by any table, for cleanup between runs."""
    for folder in _open_store(args.store).unused_folders():
        print(folder)


@_register_command("store", "output", *_QUERY_OPTIONS)
def _dashboard(args: Namespace) -> None:
    """Refresh the history and real-time dashboard tables, and print their Parquet paths."""
    store = _open_store(args.store)
    output_store = _open_store(args.output)
    query_options = _collect_query_options(args, snapshots.refresh_history_dashboard)
    snapshots.refresh_history_dashboard(
        output_store, read_partitioned_events(store), **query_options
    )
    snapshots.refresh_realtime_dashboard(
        output_store, *_read_counters_and_boards(store), args.as_of
    )
    for table in (snapshots.HISTORY_DASHBOARD, snapshots.REALTIME_DASHBOARD):
        print(*map(output_store.location, output_store.folders(table)))


@_register_command("store", "output", "--as-of", "--rows")
def _history_report(args: Namespace) -> None:
    """Write and print the first rows of the eight standard analyses."""
    events = read_partitioned_events(_open_store(args.store))
    report = snapshots.write_history_report(
        _open_store(args.output), events, args.as_of
    )
    _save_or_show(report.orderBy("report", "position", "measure"), args)


@_register_command("store", "output", "--as-of", "--scopes", "--rows")
def _realtime_report(args: Namespace) -> None:
    """Write and print the counters, top users and spike score for each scope."""
    counters_and_boards = _read_counters_and_boards(_open_store(args.store))
    report = snapshots.write_realtime_report(
        _open_store(args.output), *counters_and_boards, args.as_of, args.scopes
    )
    _save_or_show(snapshots.sort_for_display(report), args)


@_register_command("store", "output", "--rows", "--save")
def _audit(args: Namespace) -> None:
    """Show the periods whose counters and leaderboard are inconsistent."""
    periods = snapshots.audit_counter_store(
        _open_store(args.output), *_read_counters_and_boards(_open_store(args.store))
    )
    _save_or_show(periods.filter(~periods.consistent), args)


@_register_command("store", "--rows", "--save")
def _quarantine(args: Namespace) -> None:
    """Show quarantined lines with their rejection reason."""
    _save_or_show(_open_store(args.store).read(loading.QUARANTINE), args)


@_register_command(
    "store", "statement", "--values", "--since", "--until", "--rows", "--save"
)
def _sql(args: Namespace) -> None:
    """Run an ad hoc SQL query over the stored events."""
    events = stored_events(_open_store(args.store), args.since, args.until)
    _save_or_show(query_events(events, args.statement, args.values), args)


@_register_command("analysis", "store", *_QUERY_OPTIONS, "--rows", "--save")
def _analyze(args: Namespace) -> None:
    """Run an analysis over the stored events."""
    analysis = ANALYSES[args.analysis]
    query_options = _collect_query_options(args, analysis)
    _save_or_show(
        analysis(
            read_partitioned_events(_open_store(args.store)), **query_options
        ).drop(EPOCH_HOUR),
        args,
    )


@_register_command("plan", "export", *_QUERY_OPTIONS, "--rows", "--save")
def _run(args: Namespace) -> None:
    """Run a plan over an export."""
    plan = PLANS[args.plan]
    query_options = _collect_query_options(args, plan)
    _save_or_show(plan(build_session(), args.export, **query_options), args)


@_register_command("kind")
def _list(args: Namespace) -> None:
    """List the analyses, streams or plans available to `analyze`, `follow` or `run`."""
    streams = {name: job for name, (job, _) in STREAMS.items()}
    registries = {"analyses": ANALYSES, "streams": streams, "plans": PLANS}
    for name, function in registries[args.kind].items():
        print(f"{name}: {get_doc_summary(function)}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("changeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("changeflow").setLevel(logging.INFO)
    args.run(args)
