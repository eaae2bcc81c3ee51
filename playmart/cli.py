"""The command line: one subcommand per job. The exit status is 0 on success and 1 on a refusal."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.errors import InputRefused, LoadFailed
from playmart.ingest.build import build_source
from playmart.ingest.bulk_import import import_batch
from playmart.ingest.checked_edits import apply_validated_edits
from playmart.ingest.edit_logs import apply_edit_logs
from playmart.ingest.merging import merge_by_name, merge_duplicate_names
from playmart.ingest.play_feed import ingest_plays, retry_quarantine
from playmart.ingest.repairs import REPAIRS, repair_source
from playmart.metrics.dashboard import refresh_dashboard
from playmart.metrics.report import write_source_report, write_warehouse_report
from playmart.operators.collation import EXACT, IGNORE_CASE
from playmart.plans.catalog import all_plans
from playmart.quality import audit, rules
from playmart.session import build_session
from playmart.sources.extracts import open_tables, read_extract, register_views
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import IMPORT_ROWS, PLAY_FEED
from playmart.sources.store import TableStore
from playmart.sources.table import Table
from playmart.streaming.activity import AddedThenPlayedStream, SessionsStream
from playmart.streaming.edits import ListenerVersionsStream, PlaylistMirrorStream
from playmart.streaming.plays import (
    DailyGenrePlaysStream,
    FactPlaysStream,
    TopSongsStream,
)
from playmart.warehouse import maintenance
from playmart.warehouse.feed import retry_fact_quarantine
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.publishing import Database, publish_models

log = logging.getLogger("playmart")

PREVIEW_ROWS = 100

STREAMS = {
    job.NAME: job
    for job in (
        FactPlaysStream,
        ListenerVersionsStream,
        PlaylistMirrorStream,
        DailyGenrePlaysStream,
        TopSongsStream,
        SessionsStream,
        AddedThenPlayedStream,
    )
}

_LOCATIONS = {
    "extracts": "folder with one <table>.parquet per input table",
    "source": "root folder of the source tables",
    "warehouse": "root folder of the warehouse",
    "store": "root folder of a source, warehouse, report or stream",
    "path": "Parquet file or folder",
    "output": "where to write the result",
    "landing": "folder in whose <input>/ subfolders new files arrive",
}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that ``argv`` names and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(f"playmart {args.name}"),
            args,
        )
    except (InputRefused, LoadFailed) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playmart", description="Jobs of the music-listening data mart."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="command")

    def add(command: Command, *locations: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        for location in locations:
            arguments.add_argument(location, help=_LOCATIONS[location])
        return arguments

    build = add(_build_source, "extracts", "source")
    importer = add(_import_batch, "path", "source")
    add(_merge_by_name, "path", "source")
    add(_merge_lookalikes, "source")
    editor = add(_apply_edits, "extracts", "source")
    editor.add_argument(
        "--checked",
        action="store_true",
        help="quarantine the edits that would break a rule",
    )
    add(_ingest_plays, "path", "source")
    add(_retry_quarantine, "store")
    add(_repair, "extracts", "source").add_argument("repair", choices=REPAIRS)

    load = add(_load, "source", "warehouse")
    load.add_argument(
        "--run-at", type=datetime.fromisoformat, help="time of the load (default: now)"
    )
    load.add_argument(
        "--replay-history",
        action="store_true",
        help="take listener versions from listener_edits",
    )
    for arguments in (build, load):
        policies = [policy.value for policy in KeyPolicy]
        arguments.add_argument(
            "--keys",
            choices=policies,
            default="refuse",
            help="how to treat unsound primary keys",
        )

    purge = add(_purge, "source", "warehouse")
    purge.add_argument("genre_ids", type=int, nargs="+")
    reports = (
        add(_source_report, "source", "output"),
        add(_warehouse_report, "warehouse", "output"),
    )
    for arguments in (*reports, purge):
        arguments.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day to count back from (default: today)",
        )
    add(_erase_listeners, "path", "source", "warehouse")
    add(_reset, "source", "warehouse")
    dashboard = add(_refresh_dashboard, "warehouse", "output")
    publish = add(_publish, "source", "warehouse")
    publish.add_argument(
        "--names",
        nargs=2,
        default=("source", "warehouse"),
        help="the two databases' names",
    )
    for arguments in (
        importer,
        load,
        *reports,
        dashboard,
        add(_check, "source", "warehouse"),
    ):
        arguments.add_argument(
            "--collation",
            default=EXACT,
            help="how texts compare, such as UNICODE_CI_AI",
        )
        ignoring = {"dest": "collation", "action": "store_const", "const": IGNORE_CASE}
        arguments.add_argument(
            "--ignore-case", **ignoring, help="ignore case and trailing spaces"
        )

    stream = add(_stream, "source", "landing", "store")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--new-checkpoint",
        action="store_true",
        help="go on although the checkpoint was lost",
    )

    run = add(_run, "extracts")
    run.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="one of: %(choices)s"
    )
    show = add(_show, "store")
    show.add_argument("table")
    sql = add(_sql)
    sql.add_argument("query")
    sql.add_argument(
        "stores",
        nargs="*",
        help="stores or folders of extracts whose tables the query may use",
    )
    sql.add_argument(
        "--database",
        nargs=2,
        action="append",
        metavar=("NAME", "STORE"),
        help="publish a store first",
    )
    for arguments in (run, show, sql):
        arguments.add_argument(
            "--output",
            help="write all rows to this new folder instead of printing some",
        )
        arguments.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    add(_compact, "store").add_argument(
        "--buckets", type=int, help="divide the bucketed tables anew, into this many"
    )
    return parser


def _build_source(spark: SparkSession, args: Namespace) -> None:
    """Create the source tables from extracts."""
    build_source(spark, args.extracts, args.source, keys=KeyPolicy(args.keys))


def _import_batch(spark: SparkSession, args: Namespace) -> None:
    """Add a bulk import to the source and quarantine its faulty rows."""
    judged = import_batch(
        spark, read_extract(spark, args.path, IMPORT_ROWS), args.source, args.collation
    )
    _preview_verdict_counts(judged)


def _merge_by_name(spark: SparkSession, args: Namespace) -> None:
    """Add another system's rows that the source lacks by name, under new ids."""
    _preview_verdict_counts(
        merge_by_name(spark, read_extract(spark, args.path, IMPORT_ROWS), args.source)
    )


def _merge_lookalikes(spark: SparkSession, args: Namespace) -> None:
    """Merge the source's rows whose names differ only in case or trailing spaces."""
    _preview(merge_duplicate_names(spark, args.source))


def _apply_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply the three edit logs to the source."""
    if args.checked:
        _preview_verdict_counts(
            apply_validated_edits(spark, args.extracts, args.source)
        )
    else:
        apply_edit_logs(spark, args.extracts, args.source)


def _ingest_plays(spark: SparkSession, args: Namespace) -> None:
    """Add a feed of play events to the play history."""
    counts = ingest_plays(spark, read_extract(spark, args.path, PLAY_FEED), args.source)
    _preview(counts.orderBy("received_date", "verdict"))


def _retry_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Add a source's or warehouse's quarantined play events whose listener and song have since arrived."""
    retry = (
        retry_fact_quarantine
        if "dim_listener" in TableStore(spark, args.store).snapshot()
        else retry_quarantine
    )
    _preview(retry(spark, args.store).orderBy("received_date", "verdict"))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Make a housekeeping edit to a source table."""
    repair_source(spark, args.repair, args.extracts, args.source)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse from a source store or a folder of extracts."""
    options = {
        "keys": KeyPolicy(args.keys),
        "replay_history": args.replay_history,
        "collation": args.collation,
    }
    load_warehouse(spark, args.source, args.warehouse, args.run_at, **options).loaded()


def _source_report(spark: SparkSession, args: Namespace) -> None:
    """Write the sixteen metrics from the source."""
    write_source_report(spark, args.source, args.output, args.as_of, args.collation)


def _warehouse_report(spark: SparkSession, args: Namespace) -> None:
    """Write the seventeen metrics from the warehouse."""
    write_warehouse_report(
        spark, args.warehouse, args.output, args.as_of, args.collation
    )


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Bring the monthly play counts and the timelines up to date with the warehouse."""
    log.info(
        "months counted: %s",
        sorted(
            refresh_dashboard(spark, args.warehouse, args.output, args.collation).months
        ),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Enter both models in Spark's catalog as two databases, which later jobs keep current."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "this session has no metastore, so the names last only as long as it does"
        )
    log.info(
        "tables published: %s",
        publish_models(
            spark, *map(Database, args.names, (args.source, args.warehouse))
        ),
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete some genres' plays of the trailing month from both models."""
    maintenance.purge_genre_plays(
        spark, args.source, args.warehouse, args.genre_ids, args.as_of
    )


def _erase_listeners(spark: SparkSession, args: Namespace) -> None:
    """Delete the accounts in a table of listener_id, with all that is theirs, from both models."""
    accounts = read_extract(
        spark, args.path, Table("accounts", {"listener_id": "bigint"})
    )
    maintenance.erase_listeners(spark, args.source, args.warehouse, accounts)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Empty both models."""
    maintenance.reset(spark, args.source, args.warehouse)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Print the rules that either model breaks, and how their plays compare."""
    source = open_tables(spark, args.source)
    star = open_tables(spark, args.warehouse)
    _preview(
        rules.check_source(source, args.collation)
        .union(rules.check_warehouse(star))
        .where("bad_rows > 0")
    )
    _preview(audit.reconcile_plays(source, star).orderBy("month"))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.job](spark, args.source, args.store)
    if args.new_checkpoint:
        job.accept_new_checkpoint()
    job.start(args.landing, args.every).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a folder of extracts."""
    _export_or_preview(all_plans()[args.plan](spark, args.extracts), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print or export a stored table."""
    tables = open_tables(spark, args.store)
    if args.table not in tables:
        raise InputRefused(
            f"no table {args.table} at {args.store}, which has: {', '.join(tables) or 'nothing'}"
        )
    _export_or_preview(tables[args.table], args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a Spark SQL query over the tables of stores and of published databases."""
    for name, root in args.database or ():
        TableStore(spark, root).publish_as(name)
    register_views(spark, *args.stores)
    _export_or_preview(spark.sql(args.query), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a store's small files, and print the folders that it no longer uses."""
    store = TableStore(spark, args.store)
    store.compact()
    print(*store.retired_folders(), sep="\n")


def _export_or_preview(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, args.format, header=True)
    else:
        _preview(rows)


def _preview_verdict_counts(judged: DataFrame) -> None:
    _preview(judged.groupBy("verdict").count().orderBy("verdict"))


def _preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=False)
