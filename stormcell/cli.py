"""Power-outage analytics for mobile networks: one command per job.

A Kafka topic and a database are named by the settings spark.stormcell.topic.* and
spark.stormcell.database.*, so that passwords can stay in a properties file.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.bands import DEFAULT_RISK_RULE, Band, RiskRule
from stormcell.functions.places import Locality
from stormcell.functions.times import Period
from stormcell.jobs import dashboard, publishing, rain, register, storm
from stormcell.jobs.archive import AlarmArchive
from stormcell.jobs.quarantine import replay_quarantine, split_messages
from stormcell.jobs.reporting import preview
from stormcell.jobs.rollup_merge import ExactRollup
from stormcell.plans import scenario
from stormcell.plans.catalog import QUERIES
from stormcell.schemas import OUTAGES_SCHEMA, READINGS_SCHEMA
from stormcell.session import build_session
from stormcell.sources.jdbc_table import Database
from stormcell.sources.outage_csv import write_outage_csv
from stormcell.sources.parquet_table import ParquetTable
from stormcell.sources.raw_files import DEFAULT_ENCODING, ENCODINGS, FileFolder
from stormcell.sources.topics import FolderTopic, KafkaTopic, Topic
from stormcell.storage import Folder
from stormcell.streaming import (
    alerts,
    console,
    consumer,
    enrichment,
    monitoring,
    rollups,
    stations,
)
from stormcell.streaming.runner import Schedule, await_all

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_VIEWS = {
    "event-log": consumer.start_event_log,
    "rollup": rollups.start_rollup_view,
    "operator-rollup": rollups.start_operator_rollup,
    "rollup-upserts": rollups.start_rollup_upserts,
    "closed-hours": rollups.start_closed_hours,
    "deduplicated-rollup": rollups.start_deduplicated_rollup,
    "late-alarms": monitoring.start_late_alarms,
    "batch-log": monitoring.start_batch_log,
    "station-status": stations.start_station_status,
    "bursts": stations.start_bursts,
}


def profile_register(spark: SparkSession, args: Arguments) -> None:
    """Profile a folder of raw register files."""
    figures = register.profile_delivery(
        FileFolder(spark, args.files, args.encoding)
    ).figures
    preview("Profile", figures.orderBy("section", "place"), 50)


def load_register(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of raw register files into a table."""
    register.load_delivery(FileFolder(spark, args.files, args.encoding), args.output)


def merge_register(spark: SparkSession, args: Arguments) -> None:
    """Update the stored register from a folder of raw files."""
    register.merge_delivery(FileFolder(spark, args.files, args.encoding), args.output)


def load_rain(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of raw gauge files into a table."""
    rain.load_delivery(
        FileFolder(spark, args.files, args.encoding), args.output, args.zone
    )


def merge_rain(spark: SparkSession, args: Arguments) -> None:
    """Update the stored hourly rain from a folder of raw gauge files."""
    rain.upsert_delivery(
        FileFolder(spark, args.files, args.encoding),
        rain.hourly_rain_table(spark, args.output),
    )


def storm_outages(spark: SparkSession, args: Arguments) -> None:
    """Draw a city's outages in a storm and overwrite a CSV folder with them."""
    try:
        period = Period.through(*args.hours) if args.hours else scenario.STORM_PERIOD
        rule = RiskRule(tuple(args.band)) if args.band else DEFAULT_RISK_RULE
    except ValueError as mistake:
        raise SystemExit(f"check --hours and --band: {mistake}") from None
    files = [
        FileFolder(spark, folder, args.encoding)
        for folder in (args.register_files, args.rain_files)
    ]
    storm.sample_storm_outages(
        *files,
        args.csv_folder,
        Locality(args.uf, args.municipio),
        period,
        args.seed,
        rule,
    )


def export_outages(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a CSV folder with outage records from Parquet."""
    write_outage_csv(
        spark.read.schema(OUTAGES_SCHEMA).parquet(args.outages), args.csv_folder
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a CSV folder of outages as alarms."""
    publishing.publish_csv_folder(
        spark, args.csv_folder, _resolve_topic(spark, args), args.set_aside
    )


def create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the consumer's tables afresh. To fill them again, consume with a new checkpoint."""
    _get_consumer_tables(spark, args).create()


def consume(spark: SparkSession, args: Arguments) -> None:
    """Feed the event and rollup tables from the topic."""
    consumer.run_consumer(
        _resolve_topic(spark, args).stream(),
        _get_consumer_tables(spark, args),
        _build_schedule(args),
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Print the topic's events and hourly figures as they come."""
    await_all(
        console.start_console_views(
            _resolve_topic(spark, args).stream(), _build_schedule(args)
        )
    )


def keep_view(spark: SparkSession, args: Arguments) -> None:
    """Keep one live view of the topic in a table."""
    await_all(
        [
            _VIEWS[args.view](
                _resolve_topic(spark, args).stream(), args.output, _build_schedule(args)
            )
        ]
    )


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of the topic's alarms with what the stored register says about their stations."""
    stored = register.read_register(spark, args.register)
    await_all(
        [
            enrichment.start_enrichment(
                _resolve_topic(spark, args).stream(),
                stored,
                args.output,
                _build_schedule(args),
            )
        ]
    )


def alert(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of the hours in which many of a locality's registered stations alarm."""
    stored = register.read_register(spark, args.register)
    await_all(
        [
            alerts.start_mass_outage_alerts(
                _resolve_topic(spark, args).stream(),
                stored,
                args.output,
                _build_schedule(args),
            )
        ]
    )


def warn(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of heavy-rain warnings from the gauge readings that arrive in a Parquet folder."""
    stored = register.read_register(spark, args.register)
    await_all(
        [
            alerts.start_rain_warnings(
                _stream_readings(spark, args),
                stored,
                args.output,
                _build_schedule(args),
            )
        ]
    )


def match_rain(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of the topic's alarms with the gauge readings that arrive in a Parquet folder."""
    messages = _resolve_topic(spark, args).stream()
    readings = _stream_readings(spark, args)
    await_all(
        [
            enrichment.start_rain_matching(
                messages, readings, args.output, _build_schedule(args)
            )
        ]
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split the topic's messages into accepted and rejected ones."""
    split_messages(_resolve_topic(spark, args).read(), args.output)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Move the consumer's quarantined alarms that can be repaired to its event table. Stop the consumer first."""
    tables = _get_consumer_tables(spark, args)
    replay_quarantine(tables.rejected_messages, tables.events)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Add the topic's new alarms to an archive with one folder per day."""
    AlarmArchive(spark, args.output).backfill(_resolve_topic(spark, args).read())


def merge_rollup(spark: SparkSession, args: Arguments) -> None:
    """Merge the topic's new alarms into exact hourly figures."""
    ExactRollup(spark, args.output).merge(_resolve_topic(spark, args).read())


def refresh_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's panels for all municipalities."""
    dashboard.refresh_dashboard(
        _get_consumer_tables(spark, args).events.read(), args.output
    )


def show_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print one municipality's dashboard straight from the consumer's tables."""
    tables = _get_consumer_tables(spark, args)
    dashboard.serve_dashboard(
        tables.events.read(), tables.rollup.read(), args.municipio, args.rows
    )


def run_chain(spark: SparkSession, args: Arguments) -> None:
    """Take outage records from Parquet all the way to the dashboard."""
    dashboard.run_dashboard_pipeline(
        spark.read.schema(OUTAGES_SCHEMA).parquet(args.outages), args.output
    )


def list_unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that a table no longer uses. They can be deleted once nothing is reading them."""
    for folder in ParquetTable.open(spark, args.table).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        preview(args.name, result, args.rows)


def build_parser() -> argparse.ArgumentParser:
    """The parser; what it returns has the chosen command as ``run``."""
    parser = argparse.ArgumentParser(prog="stormcell", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--encoding",
        choices=ENCODINGS,
        default=DEFAULT_ENCODING,
        help="of the files (%(default)s)",
    )
    topic = argparse.ArgumentParser(add_help=False)
    topic.set_defaults(files_per_batch=None)
    topic.add_argument(
        "--topic-folder", help="a folder that stands in for the Kafka topic"
    )
    timing = argparse.ArgumentParser(add_help=False)
    timing.add_argument(
        "--every",
        default=consumer.LIVE_TRIGGER_INTERVAL,
        help="trigger interval (%(default)s)",
    )
    timing.add_argument("--once", action="store_true", help="catch up and stop")
    stream = argparse.ArgumentParser(add_help=False, parents=[topic, timing])
    stream.add_argument(
        "--files-per-batch", type=int, help="pace the backlog of a folder topic"
    )

    command(profile_register, "files", options=[raw])
    command(load_register, "files", "output", options=[raw])
    command(merge_register, "files", "output", options=[raw])
    command(load_rain, "files", "output", options=[raw]).add_argument(
        "--zone", default="UTC", help="of their clock"
    )
    command(merge_rain, "files", "output", options=[raw])
    _add_storm_arguments(
        command(
            storm_outages, "register_files", "rain_files", "csv_folder", options=[raw]
        )
    )
    command(export_outages, "outages", "csv_folder")
    command(publish, "csv_folder", "set_aside", options=[topic])
    command(create_tables, "tables")
    command(consume, "tables", "checkpoint", options=[stream])
    command(watch, "checkpoint", options=[stream])
    command(keep_view, "output", "checkpoint", options=[stream]).add_argument(
        "--view", choices=_VIEWS, required=True
    )
    command(enrich, "register", "output", "checkpoint", options=[stream])
    command(alert, "register", "output", "checkpoint", options=[stream])
    command(warn, "readings", "register", "output", "checkpoint", options=[timing])
    command(match_rain, "readings", "output", "checkpoint", options=[stream])
    command(quarantine, "output", options=[topic])
    command(repair, "tables")
    command(archive, "output", options=[topic])
    command(merge_rollup, "output", options=[topic])
    command(refresh_dashboard, "tables", "output")
    command(show_dashboard, "tables", "municipio").add_argument(
        "--rows", type=int, default=200, help="rows per panel"
    )
    command(run_chain, "outages", "output")
    command(list_unused, "table")
    _add_query_arguments(command(query))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args.run(
        build_session(settings=dict(setting.split("=", 1) for setting in args.conf)),
        args,
    )


def _add_storm_arguments(parser: argparse.ArgumentParser) -> None:
    def band(text: str) -> Band:
        from_mm, probability, base_minutes = text.split(":")
        return Band(int(from_mm), float(probability), int(base_minutes))

    parser.add_argument("--uf", default=scenario.CITY.uf)
    parser.add_argument("--municipio", default=scenario.CITY.municipio)
    parser.add_argument(
        "--hours", nargs=2, type=datetime.fromisoformat, metavar=("FIRST", "LAST")
    )
    parser.add_argument("--seed", type=int, default=scenario.SEED)
    parser.add_argument(
        "--band", action="append", type=band, metavar="MM:PROBABILITY:MINUTES"
    )


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print otherwise")


def _resolve_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.topic_folder:
        if not Folder(spark, args.topic_folder).names():
            log.warning("nothing has been published to %s yet", args.topic_folder)
        return FolderTopic(
            spark, args.topic_folder, files_per_batch=args.files_per_batch
        )
    if topic := KafkaTopic.from_settings(spark):
        return topic
    raise SystemExit(
        "give --topic-folder, or set spark.stormcell.topic.brokers and spark.stormcell.topic.name"
    )


def _stream_readings(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.readStream.schema(READINGS_SCHEMA).parquet(args.readings)


def _get_consumer_tables(
    spark: SparkSession, args: Arguments
) -> consumer.ConsumerTables:
    return consumer.ConsumerTables.at(spark, args.tables, Database.from_settings(spark))


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.checkpoint, None if args.once else args.every)
