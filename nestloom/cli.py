"""Command-line interface for the film catalogue: ``python -m nestloom <command> --help``."""

import argparse
import logging
import os
import re
import signal
import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nestloom.catalogue import (
    CATALOGUE,
    COLLECTIONS,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    open_catalogue,
)
from nestloom.operators.paging import PAGE_SIZE
from nestloom.paths import Path
from nestloom.plans import ingest, rebuild, repair
from nestloom.plans.landing import land_cycle
from nestloom.plans.replica import replay_outbox
from nestloom.plans.restore import restore_source
from nestloom.plans.service import POLL_INTERVAL, poll
from nestloom.plans.strict_sync import run_strict_cycle
from nestloom.plans.sync import run_cycle
from nestloom.session import build_session
from nestloom.sinks.bulk_files import (
    ACTIONS_PER_FILE,
    serialize_collections,
    index_action,
    write_bulk_files,
)
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.index_definitions import write_index_definitions
from nestloom.sinks.lease import AlreadyRunningError
from nestloom.sinks.marks import WatermarkStore, collect_watermarks, import_state
from nestloom.sinks.search_server import SearchServer
from nestloom.sinks.store import TableStore
from nestloom.sources.tables import CONNECTIONS, TypedSource
from nestloom.streaming.documents import sync_from_notices
from nestloom.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "NESTLOOM_DB_USER", "password": "NESTLOOM_DB_PASSWORD"}
DURATION_UNITS = {
    "": "seconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90``, ``30s``, ``5m``, ``2h`` or ``1d``."""
    if not (match := re.fullmatch(r"(\d+(?:\.\d+)?)([smhd]?)", text)):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: float(match[1])})


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "source": {"required": True, "help": "folder of Parquet tables, or a JDBC URL"},
    "connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "database connections for reading one table",
    },
    "target": {"required": True, "help": "folder of the collections"},
    "state": {"required": True, "help": "folder of the sync marks"},
    "input": {"required": True, "help": "file or folder to read"},
    "output": {"required": True, "help": "new folder to write"},
    "deletes": {"help": "also write the delete actions to this new folder"},
    "outbox": {"help": "also write what changes as bulk files below this folder"},
    "server": {"help": "also send the documents to the search server at this URL"},
    "batch-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "documents in one request to the server",
    },
    "lookback": {
        "type": duration,
        "default": timedelta(0),
        "help": "reread edits this far behind the marks",
    },
    "interval": {
        "type": duration,
        "default": POLL_INTERVAL,
        "help": "time between cycles (default 5m)",
    },
    "per-file": {
        "type": int,
        "default": ACTIONS_PER_FILE,
        "help": "most documents in one bulk file",
    },
    "conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "a Spark setting, as key=value",
    },
}


def _source(spark: SparkSession, args: argparse.Namespace) -> TypedSource:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    source = open_catalogue(
        spark, args.source, partitions=args.connections, options=credentials
    )
    for table in SOURCE_SCHEMAS:
        source.check(table)
    return source


def _open_locations(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[TypedSource, TableStore, WatermarkStore]:
    return (
        _source(spark, args),
        TableStore(spark, args.target),
        WatermarkStore(spark, args.state),
    )


def _build_delivery(args: argparse.Namespace) -> DocumentPublisher:
    return DocumentPublisher(
        SearchServer(args.server, args.batch_size) if args.server else None, args.outbox
    )


def _read_all_documents(target: TableStore) -> DataFrame:
    return serialize_collections(
        {collection: target.read(collection.table) for collection in COLLECTIONS}
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one sync cycle. The first one creates and fills the collections."""
    run_cycle(
        *_open_locations(spark, args),
        lookback=args.lookback,
        delivery=_build_delivery(args),
    )


def _strict_sync(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one cycle that halts at invalid documents, and exit with status 1 if it met any."""
    statuses = run_strict_cycle(
        *_open_locations(spark, args), delivery=_build_delivery(args)
    )
    blocked_tables = {
        table: status for table, status in statuses.items() if status.blocking_rows
    }
    for table, status in blocked_tables.items():
        log.error(
            "%s is blocked by %d rows, first by %s",
            table,
            status.blocking_rows,
            status.first_blocker_id,
        )
    return 1 if blocked_tables else 0


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run sync cycles until stopped."""
    options = {
        "interval": args.interval,
        "lookback": args.lookback,
        "delivery": _build_delivery(args),
    }
    for cycle_number, _ in enumerate(
        poll(*_open_locations(spark, args), keep_going=True, **options), start=1
    ):
        log.info("cycle %d is complete", cycle_number)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync from the Parquet files of change notices that arrive in a folder. Interval 0 catches up and stops."""
    change_events_df = read_parquet_stream(
        spark, args.input, TABLE_SCHEMAS["change_feed"]
    )
    source = _source(spark, args)
    target = TableStore(spark, args.target)
    sync_from_notices(
        change_events_df,
        source,
        target,
        interval=args.interval,
        delivery=_build_delivery(args),
    ).awaitTermination()


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all collections anew and switch over to them."""
    rebuild.rebuild_all(*_open_locations(spark, args), delivery=_build_delivery(args))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry rejects, rebuild movies whose links changed, recount genres, and purge deleted rows."""
    repair.repair_all(
        _source(spark, args),
        TableStore(spark, args.target),
        args.deletes,
        _build_delivery(args),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge what the runs so far have written into one folder per collection, which makes reading cheaper."""
    TableStore(spark, args.target).fold(CATALOGUE.tables)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the bulk files of an outbox to the collections of a replica."""
    replay_outbox(Path(spark, args.input), TableStore(spark, args.target), COLLECTIONS)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy just the source rows that the next cycle needs to a folder that can be its source."""
    land_cycle(
        _source(spark, args), WatermarkStore(spark, args.state).load(), args.output
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the five source tables from the collections."""
    target = TableStore(spark, args.target)
    restore_source(
        {collection: target.read(collection.table) for collection in COLLECTIONS},
        Path(spark, args.output),
    )


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a Parquet table of raw bulk items and apply the good ones to the collections."""
    items_df = spark.read.schema(TABLE_SCHEMAS["bulk_items"]).parquet(args.input)
    ingest.apply_items(items_df, TableStore(spark, args.target), COLLECTIONS)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the collections as bulk files, with the index definitions that a search server needs for them."""
    write_bulk_files(
        _read_all_documents(TableStore(spark, args.target)),
        index_action(),
        args.output,
        args.per_file,
    )
    write_index_definitions(COLLECTIONS, Path(spark, args.output))


def _send(spark: SparkSession, args: argparse.Namespace) -> int:
    """Send the whole collections to a search server, and exit with status 1 if it refused any document."""
    if not args.server:
        raise SystemExit("--server is required")
    target = TableStore(spark, args.target)
    server = SearchServer(args.server, args.batch_size)
    server.create_indexes(COLLECTIONS)
    return 0 if server.send(_read_all_documents(target), target).isEmpty() else 1


def _import_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over the marks of a JSON state file with keys like film_work_last_modified."""
    WatermarkStore(spark, args.state).save(
        collect_watermarks(import_state(spark, args.input))
    )


SOURCE_OPTIONS = "source connections"
DELIVERY_OPTIONS = "outbox server batch-size"
COMMANDS = {
    "sync": (_sync, f"{SOURCE_OPTIONS} target state lookback {DELIVERY_OPTIONS}"),
    "strict-sync": (_strict_sync, f"{SOURCE_OPTIONS} target state {DELIVERY_OPTIONS}"),
    "poll": (
        _poll,
        f"{SOURCE_OPTIONS} target state interval lookback {DELIVERY_OPTIONS}",
    ),
    "stream": (_stream, f"{SOURCE_OPTIONS} target input interval {DELIVERY_OPTIONS}"),
    "rebuild": (_rebuild, f"{SOURCE_OPTIONS} target state {DELIVERY_OPTIONS}"),
    "repair": (_repair, f"{SOURCE_OPTIONS} target deletes {DELIVERY_OPTIONS}"),
    "fold": (_compact, "target"),
    "replay": (_replay, "target input"),
    "extract": (_extract, f"{SOURCE_OPTIONS} state output"),
    "restore": (_restore, "target output"),
    "apply": (_apply, "target input"),
    "export": (_export, "target output per-file"),
    "send": (_send, "target server batch-size"),
    "import-state": (_import_state, "state input"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nestloom", description="Keep search collections in step with a catalogue."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options.split(), "conf"]:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def run_command(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 2 if another run holds the lease."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        return args.run(spark, args) or 0
    except AlreadyRunningError as exc:
        log.warning("%s", exc)
        return 2


def main() -> int:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nestloom").setLevel(logging.INFO)
    # Raising SystemExit on SIGTERM releases the lease, so the next run does not have to wait for it to expire.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    return run_command()
