"""Command-line interface: ``python -m threadlake <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from threadlake import catalog, schemas
from threadlake.plans.archive.update import update_archive
from threadlake.plans.ingest import upkeep
from threadlake.plans.ingest.job import MODES, ingest, seed_store
from threadlake.plans.ingest.pages import build_pending_requests
from threadlake.plans.prepare.job import ingest_and_prepare, prepare
from threadlake.plans.prepare.refresh import IncrementalReadyTables
from threadlake.plans.prepare.rules import (
    COMMENT_WINDOW,
    COMMUNITY_KEY,
    MAX_DEPTH,
    Rules,
)
from threadlake.runtime.session import get_session
from threadlake.sources.raw_store import RawStore
from threadlake.streaming.responses import IngestStream


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "--ids": {
        "required": True,
        "help": "headerless CSV file, or folder of files, of post IDs",
    },
    "--responses": {
        "required": True,
        "help": "Parquet file or folder of landed responses",
    },
    "--store": {"required": True, "help": "folder of the raw store"},
    "--ready": {"required": True, "help": "folder of the ready tables"},
    "--mode": {"choices": list(MODES), "default": "both", "help": "what to ingest"},
    "--max-depth": {
        "type": int,
        "default": MAX_DEPTH,
        "help": "deepest reply level to keep",
    },
    "--window-hours": {
        "type": float,
        "default": COMMENT_WINDOW / timedelta(hours=1),
        "help": "how long after its post a comment may have been made",
    },
    "--community-key": {
        "default": COMMUNITY_KEY,
        "help": "key of a post's community object",
    },
    "--base-url": {"default": "", "help": "text to put before each request's path"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--database": {
        "required": True,
        "nargs": "+",
        "help": "SQLite files on a shared volume",
    },
    "--stores": {
        "required": True,
        "nargs": "+",
        "help": "raw stores; the first wins a tie",
    },
    "--archive": {"required": True, "help": "folder of the archive"},
    "--to": {"required": True, "help": "folder for the new raw store"},
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--out": {
        "help": "new folder for the result as Parquet; without it some rows are shown"
    },
    "--out-dir": {"help": "folder in which to keep the files that the query writes"},
    "--size": {"type": int, "help": "IDs for each kind of work"},
    "--seed": {"type": int, "help": "seed of the draw"},
    "--cutoff": {
        "type": _parse_timestamp,
        "help": "learn only from rows before this time",
    },
    "--last-refresh": {"type": _parse_timestamp, "help": "time of the earlier build"},
}
_RULE_OPTIONS = ("--max-depth", "--window-hours", "--community-key")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadlake").setLevel(logging.INFO)
    args.command(args)


def _ingest(args: argparse.Namespace) -> None:
    """Store the landed responses for the listed post IDs."""
    spark = get_session()
    ingest(spark, args.ids, _read_responses(spark, args), args.store, args.mode)


def _stream(args: argparse.Namespace) -> None:
    """Ingest only the response files that have landed since the last run."""
    spark = get_session()
    seed_store(RawStore(spark, args.store), args.ids)
    job = IngestStream(spark, f"{args.store}/_stream", args.store)
    job.start(args.responses, every=args.every).awaitTermination()


def _requests(args: argparse.Namespace) -> None:
    """List the requests that a fetcher must still make."""
    spark = get_session()
    ledger = RawStore(spark, args.store).ledger()
    _write_or_show(
        build_pending_requests(ledger, _read_responses(spark, args), args.base_url),
        args,
    )


def _prepare(args: argparse.Namespace) -> None:
    """Validate the raw store and replace the five ready tables."""
    prepare(get_session(), args.store, args.ready, _build_rules(args))


def _collect(args: argparse.Namespace) -> None:
    """Run ingest and then prepare."""
    spark = get_session()
    responses = _read_responses(spark, args)
    ingest_and_prepare(
        spark, args.ids, responses, args.store, args.ready, _build_rules(args)
    )


def _refresh(args: argparse.Namespace) -> None:
    """Update incrementally kept ready tables with the raw rows that they have not seen."""
    store = RawStore(get_session(), args.store)
    tables = IncrementalReadyTables(store.spark, args.ready, _build_rules(args))
    tables.refresh(store.read("posts"), store.read("comments"))


def _compact(args: argparse.Namespace) -> None:
    """Copy a raw store to a new one with few, well-sized files."""
    upkeep.compact_store(RawStore(get_session(), args.store), args.to)


def _import_sqlite(args: argparse.Namespace) -> None:
    """Copy a collection kept in SQLite files to a new raw store."""
    upkeep.import_sqlite_store(get_session(), args.database, args.to)


def _merge(args: argparse.Namespace) -> None:
    """Combine the raw stores of separate runs into a new one."""
    upkeep.merge_stores(
        [RawStore(get_session(), path) for path in args.stores], args.to
    )


def _reopen(args: argparse.Namespace) -> None:
    """Copy a raw store to a new one in which work marked done too soon is pending again."""
    upkeep.reopen_incomplete(
        RawStore(get_session(), args.store), args.to, _build_rules(args)
    )


def _archive(args: argparse.Namespace) -> None:
    """Merge a raw store into an archive and publish its five tables as a new version."""
    update_archive(get_session(), args.store, args.archive, _build_rules(args))


def _query(args: argparse.Namespace) -> None:
    """Run one query over a folder of tables."""
    options = {
        name: getattr(args, name) for name in catalog.get_query_options(args.query)
    }
    _write_or_show(args.query(get_session(), args.data, **options), args)


def _queries(_args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in catalog.queries().items():
        print(f"{name:28} {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "ingest": (_ingest, "--ids", "--responses", "--store", "--mode"),
        "stream": (_stream, "--ids", "--responses", "--store", "--every"),
        "requests": (_requests, "--responses", "--store", "--base-url", "--out"),
        "prepare": (_prepare, "--store", "--ready", *_RULE_OPTIONS),
        "collect": (
            _collect,
            "--ids",
            "--responses",
            "--store",
            "--ready",
            *_RULE_OPTIONS,
        ),
        "refresh": (_refresh, "--store", "--ready", *_RULE_OPTIONS),
        "compact": (_compact, "--store", "--to"),
        "import-sqlite": (_import_sqlite, "--database", "--to"),
        "merge": (_merge, "--stores", "--to"),
        "reopen": (_reopen, "--store", "--to", *_RULE_OPTIONS),
        "archive": (_archive, "--store", "--archive", *_RULE_OPTIONS),
        "query": (_query,),
        "queries": (_queries,),
    }
    parser = argparse.ArgumentParser(prog="threadlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    _add_query_subparsers(subparsers.choices["query"])
    return parser


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in catalog.queries().items():
        subparser, defaults = subparsers.add_parser(name), catalog.get_query_options(
            query
        )
        for option in (
            "--data",
            "--out",
            *(f"--{key.replace('_', '-')}" for key in defaults),
        ):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(query=query, **defaults)


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.parquet(args.responses).select(*schemas.RESPONSES)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(args.max_depth, timedelta(hours=args.window_hours), args.community_key)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)
