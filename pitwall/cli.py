"""Run the timing services, the live views and the batch jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitwall.catalog import JOBS_BY_AREA, JOBS
from pitwall.files import Location
from pitwall.plans.dashboard.refresh import refresh_charts
from pitwall.plans.ingest.topics import replay_topics
from pitwall.plans.store.archive import archive_sessions
from pitwall.plans.warehouse.audit import reconcile
from pitwall.plans.warehouse.repair import backfill_sessions, merge_revisions
from pitwall.plans.warehouse.sync import (
    POLL_SECONDS,
    cold_start,
    sync_or_reload_once,
    poll_store,
)
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    EXTRACTOR_ENVELOPE,
    KAFKA_ENVELOPE,
    LANDED_ENVELOPE,
    LANDED_SCHEMAS,
)
from pitwall.session import build_session
from pitwall.sinks.table import list_superseded_folders
from pitwall.sinks.warehouse import open_warehouse, read_warehouse
from pitwall.sources.store import read_store
from pitwall.sources.tables import read_table, table_path
from pitwall.streaming.cars import LiveLeaderboard, PositionTimeline, ReportStretches
from pitwall.streaming.changelog import ChangelogFollower
from pitwall.streaming.existing_store import ExistingStoreProcessor
from pitwall.streaming.extractor import Extractor
from pitwall.streaming.follower import SessionFollower
from pitwall.streaming.job import StreamJob, run_until_caught_up, serve
from pitwall.streaming.laps import LapChanges, LapDrivers, LapPositions
from pitwall.streaming.messages import LapMessages, MessageDedup, SessionEnds
from pitwall.streaming.processor import Processor
from pitwall.streaming.services import Services
from pitwall.streaming.topics import TopicDecoder, TopicThroughput

PRODUCERS = {
    "extractor": EXTRACTOR_ENVELOPE,
    "landed": LANDED_ENVELOPE,
    "broker": KAFKA_ENVELOPE,
}
LIVE_VIEWS = {
    view.name: view
    for view in (
        *(TopicDecoder, TopicThroughput, LapChanges, LapPositions, LapDrivers),
        *(
            MessageDedup,
            SessionEnds,
            LapMessages,
            LiveLeaderboard,
            PositionTimeline,
            ReportStretches,
        ),
    )
}

_LOCATION_HELP = {
    "data": "a folder with one NAME.parquet per table",
    "snapshots": "the Parquet files in which polled responses land",
    "topics": "a folder of topic records, or kafka://SERVERS/PREFIX",
    "source": "a data folder, or for the two topic views the landed topic records",
    "store": "the store: a folder or a jdbc: URL",
    "warehouse": "the warehouse: a folder or a jdbc: URL",
    "archive": "where finished sessions go: a folder or a jdbc: URL",
    "output": "the folder that receives the tables",
    "folder": "an output, store, warehouse or state folder",
    "state": "the folder in which progress is kept; give the same one to resume",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitwall").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def list_jobs(_: Namespace) -> None:
    """List the jobs that can be run on a data folder."""
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines += [
            area,
            *(f"  {job.__name__:32} {job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    print("\n".join(lines))


def describe_job(options: Namespace) -> None:
    """Print a job's fully qualified name and documentation."""
    job = JOBS[options.job]
    print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}")


def run_job(options: Namespace) -> None:
    """Run one job on a data folder."""
    _output_result(JOBS[options.job](build_session(), options.data), options)


def run_sql(options: Namespace) -> None:
    """Run a Spark SQL statement over the tables of a data folder and the results of any jobs."""
    spark = build_session()
    for name in LANDED_SCHEMAS:
        if Location(spark, table_path(options.data, name)).exists():
            read_table(spark, options.data, name).createOrReplaceTempView(name)
    for name in options.view:
        JOBS[name](spark, options.data).createOrReplaceTempView(name)
    _output_result(spark.sql(options.statement), options)


def extract(options: Namespace) -> None:
    """Extract topic records from polled snapshots."""
    locations = options.snapshots, options.output, options.state
    _run_streaming_stages(
        [
            [
                Extractor(
                    build_session(), *locations, options.broker, options.convert_offsets
                )
            ]
        ],
        options,
    )


def process(options: Namespace) -> None:
    """Process topic records into the position changelog, the lap table and the message table."""
    locations = options.topics, options.output, options.state
    _run_streaming_stages(
        [
            Processor(
                build_session(), *locations, PRODUCERS[options.producer], options.store
            ).jobs
        ],
        options,
    )


def process_existing(options: Namespace) -> None:
    """Stream topic records into a store that has only its declared columns and may already contain rows."""
    locations = options.topics, options.store, options.state
    _run_streaming_stages(
        [
            ExistingStoreProcessor(
                build_session(), *locations, PRODUCERS[options.producer]
            ).jobs
        ],
        options,
    )


def follow_changelog(options: Namespace) -> None:
    """Consume a position changelog to maintain current positions and the position as of each lap's start."""
    locations = options.data, options.output, options.state
    _run_streaming_stages(
        [[ChangelogFollower(build_session(), *locations, options.changelog)]], options
    )


def archive(options: Namespace) -> None:
    """Move finished sessions from the store to an archive."""
    envelope = PRODUCERS.get(options.producer, EMPTY_ENVELOPE)
    _output_result(
        archive_sessions(build_session(), options.store, options.archive, envelope),
        options,
    )


def follow(options: Namespace) -> None:
    """Stream the current session from a file-based store into the warehouse, including revised laps."""
    locations = options.store, options.warehouse, options.state
    _run_streaming_stages(
        [
            [
                SessionFollower(
                    build_session(),
                    *locations,
                    EXTRACTOR_ENVELOPE if options.per_feed else EMPTY_ENVELOPE,
                )
            ]
        ],
        options,
    )


def run_services(options: Namespace) -> None:
    """Run the extractor, the processor and the warehouse sync together."""
    _run_streaming_stages(
        Services(
            build_session(), options.snapshots, options.output, options.state
        ).stages,
        options,
    )


def report_lag(options: Namespace) -> None:
    """Report warehouse lag per feed, given the locations of the running or stopped services."""
    _output_result(
        Services(
            build_session(), options.snapshots, options.output, options.state
        ).freshness(),
        options,
    )


def run_view(options: Namespace) -> None:
    """Refresh a live view and show its result."""
    view = LIVE_VIEWS[options.name](
        build_session(), options.source, options.output, options.state
    )
    _run_streaming_stages([[view]], options)
    _output_result(view.result(), options)


def replay_history(options: Namespace) -> None:
    """Replay the decoded tables of a data folder to topics."""
    replay_topics(build_session(), options.data, options.topics)


def sync(options: Namespace) -> None:
    """Incrementally sync the current session from a folder or database to the warehouse using an id cursor."""
    spark = build_session()
    locations = (options.store, options.warehouse, options.state)
    if options.cold_start:
        cold_start(spark, *locations)
    if options.forever:
        poll_store(spark, *locations, options.poll_seconds or POLL_SECONDS)
    elif not options.cold_start:
        sync_or_reload_once(spark, *locations)


def audit(options: Namespace) -> None:
    """Reconcile the warehouse against the store and list the mismatched ids."""
    spark = build_session()
    warehouse_dfs = read_warehouse(open_warehouse(spark, options.warehouse))
    _output_result(reconcile(read_store(spark, options.store), warehouse_dfs), options)


def repair(options: Namespace) -> None:
    """Update the sessions in the warehouse to match the store."""
    spark = build_session()
    envelope = EXTRACTOR_ENVELOPE if options.per_feed else EMPTY_ENVELOPE
    store_dfs = read_store(spark, options.store, envelope)
    repair_table = backfill_sessions if options.all_sessions else merge_revisions
    for name, table in open_warehouse(spark, options.warehouse, envelope).items():
        repair_table(table, store_dfs[name])


def dashboard(options: Namespace) -> None:
    """Refresh all chart tables from the warehouse."""
    warehouse_dfs = read_warehouse(open_warehouse(build_session(), options.warehouse))
    _output_result(refresh_charts(warehouse_dfs, options.output), options)


def list_superseded(options: Namespace) -> None:
    """List the folders that tables no longer reference so they can be expired. Nothing is deleted."""
    for folder in list_superseded_folders(build_session(), options.folder):
        print(folder)


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _run_streaming_stages(
    stages: Sequence[Sequence[StreamJob]], options: Namespace
) -> None:
    if options.forever:
        serve(stages, poll_seconds=options.poll_seconds)
    else:
        for stage in stages:
            run_until_caught_up(*stage)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitwall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_args = ArgumentParser(add_help=False)
    job_args.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names that 'list' shows"
    )
    save_args = ArgumentParser(add_help=False)
    save_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not to the screen",
    )
    poll_args = ArgumentParser(add_help=False)
    poll_args.add_argument(
        "--forever",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    poll_args.add_argument(
        "--poll-seconds",
        type=float,
        help="the cadence (default: 5, and 10 for the warehouse)",
    )

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_locations(subparser: ArgumentParser, *locations: str) -> ArgumentParser:
        for location in locations:
            subparser.add_argument(location, help=_LOCATION_HELP[location])
        return subparser

    add_command("list", list_jobs)

    add_command("describe", describe_job, job_args)

    add_locations(add_command("run", run_job, job_args, save_args), "data")

    subparser = add_locations(add_command("sql", run_sql, save_args), "data")
    subparser.add_argument("statement", help="the statement")
    subparser.add_argument(
        "--view",
        action="append",
        default=[],
        choices=JOBS,
        metavar="JOB",
        help="offer a job as a view",
    )

    subparser = add_locations(
        add_command("extract", extract, poll_args), "snapshots", "output", "state"
    )
    subparser.add_argument(
        "--broker", default="", help="also send the records to kafka://SERVERS/PREFIX"
    )
    subparser.add_argument(
        "--convert-offsets",
        action="store_true",
        help="publish true UTC instead of dropping offsets",
    )

    subparser = add_locations(
        add_command("process", process, poll_args), "topics", "output", "state"
    )
    subparser.add_argument(
        "--producer", choices=PRODUCERS, required=True, help="who wrote the topics"
    )
    subparser.add_argument(
        "--store",
        default="",
        help="a folder or jdbc: URL for the store (default: the output)",
    )

    subparser = add_locations(
        add_command("process-existing", process_existing, poll_args),
        "topics",
        "store",
        "state",
    )
    subparser.add_argument(
        "--producer",
        choices=["landed", "broker"],
        required=True,
        help="who wrote the topics",
    )

    subparser = add_locations(
        add_command("follow-changelog", follow_changelog, poll_args),
        "data",
        "output",
        "state",
    )
    subparser.add_argument(
        "--changelog",
        default="",
        help="a published log or kafka://SERVERS/PREFIX (default: the data's)",
    )

    subparser = add_locations(
        add_command("archive", archive, save_args), "store", "archive"
    )
    subparser.add_argument(
        "--producer",
        choices=[*PRODUCERS, "none"],
        required=True,
        help="whose arrival columns it has",
    )

    subparser = add_locations(
        add_command("follow", follow, poll_args), "store", "warehouse", "state"
    )
    subparser.add_argument(
        "--per-feed",
        action="store_true",
        help="the store was built from the extractor's topics",
    )

    add_locations(
        add_command("services", run_services, poll_args), "snapshots", "output", "state"
    )

    add_locations(
        add_command("lag", report_lag, save_args), "snapshots", "output", "state"
    )

    subparser = add_command("view", run_view, poll_args, save_args)
    subparser.add_argument("name", choices=LIVE_VIEWS)
    add_locations(subparser, "source", "output", "state")

    add_locations(add_command("replay", replay_history), "data", "topics")

    subparser = add_locations(
        add_command("sync", sync, poll_args), "store", "warehouse", "state"
    )
    subparser.add_argument(
        "--cold-start",
        action="store_true",
        help="empty the warehouse first, whatever it holds",
    )

    add_locations(add_command("audit", audit, save_args), "store", "warehouse")

    subparser = add_locations(add_command("repair", repair), "store", "warehouse")
    subparser.add_argument(
        "--all-sessions",
        action="store_true",
        help="also load the sessions that were never served",
    )
    subparser.add_argument(
        "--per-feed",
        action="store_true",
        help="the store was built from the extractor's topics",
    )

    add_locations(add_command("dashboard", dashboard, save_args), "warehouse", "output")

    add_locations(add_command("superseded", list_superseded), "folder")
    return parser
