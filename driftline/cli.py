"""Command-line interface. Run `python -m driftline --help` to list the commands."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftline.plans import Query, all_queries
from driftline.plans.absence.streams import AbsenceJob
from driftline.plans.counters.streams import ParseTicksJob, UnionSumJob
from driftline.plans.enrichment.history import CustomerHistory
from driftline.plans.enrichment.ordering import (
    LateTradesJob,
    ReorderJob,
    ResentTradesJob,
)
from driftline.plans.enrichment.streams import (
    CustomerStateJob,
    EnrichedTableJob,
    EnrichmentJob,
    LatestInfoJob,
)
from driftline.plans.files.counts import count_lines, count_words, format_line_count
from driftline.plans.files.streams import (
    FrequentWordsJob,
    IngestJob,
    MissingMarkerJob,
    NewEntriesJob,
    RunningWordCountJob,
)
from driftline.plans.persons.streams import AddressJob
from driftline.plans.profiling.marks import DerivedMarksJob
from driftline.plans.sensors.last_value import (
    LastValueJob,
    LastValueTable,
    ReadingChangeJob,
)
from driftline.plans.sensors.routing import MultiOutputJob, PartitionTagJob
from driftline.plans.sensors.streams import (
    CountWindowJob,
    RecoveryPatternJob,
    WindowFunctionJob,
    WindowPatternJob,
)
from driftline.plans.sessions.streams import (
    ActiveViewersJob,
    CogroupFunctionJob,
    LateRefireJob,
    PlaybackStallJob,
    SessionCogroupJob,
)
from driftline.plans.trading.landings import LandedTradingJob
from driftline.plans.trading.live import LiveTradingJob
from driftline.plans.trading.monitoring import FeedQualityJob, UnansweredPositionsJob
from driftline.plans.trading.streams import (
    PositionTableJob,
    TradeBarsJob,
    TradingJob,
    look_up_positions,
)
from driftline.plans.trading.watch import PositionWatcher
from driftline.session import build_session
from driftline.sources.feeds import (
    BID_LINES,
    CUSTOMER_UPDATES,
    DOCUMENTS,
    OBSERVATIONS,
    POSITION_LINES,
)
from driftline.sources.sockets import read_socket_lines
from driftline.sources.texts import read_text_lines, create_text_df
from driftline.storage.folders import Folder
from driftline.storage.scratch import scratch_path
from driftline.storage.tables import KeyedTable
from driftline.streaming.incremental import list_obsolete_state
from driftline.streaming.job import Source, StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "trading": TradingJob,
    "live-trading": LiveTradingJob,
    "landed-trading": LandedTradingJob,
    "position-table": PositionTableJob,
    "trade-bars": TradeBarsJob,
    "unanswered-positions": UnansweredPositionsJob,
    "feed-quality": FeedQualityJob,
    "enrichment": EnrichmentJob,
    "enriched-table": EnrichedTableJob,
    "latest-info": LatestInfoJob,
    "customer-state": CustomerStateJob,
    "late-trades": LateTradesJob,
    "reorder": ReorderJob,
    "resent-trades": ResentTradesJob,
    "session-cogroup": SessionCogroupJob,
    "cogroup-function": CogroupFunctionJob,
    "session-refire": LateRefireJob,
    "playback-stalls": PlaybackStallJob,
    "active-viewers": ActiveViewersJob,
    "count-window": CountWindowJob,
    "window-pattern": WindowPatternJob,
    "window-function": WindowFunctionJob,
    "recovery-pattern": RecoveryPatternJob,
    "last-value": LastValueJob,
    "reading-changes": ReadingChangeJob,
    "partition-tag": PartitionTagJob,
    "multi-output": MultiOutputJob,
    "absence": AbsenceJob,
    "union-sum": UnionSumJob,
    "parse-ticks": ParseTicksJob,
    "new-entries": NewEntriesJob,
    "ingest": IngestJob,
    "running-word-count": RunningWordCountJob,
    "frequent-words": FrequentWordsJob,
    "missing-markers": MissingMarkerJob,
    "addresses": AddressJob,
    "derived-marks": DerivedMarksJob,
}

_SOCKET = "socket://"
_WATCH_PREFIX = "watch:"
_GAUGE_INTERVAL_SECONDS = 5

Handler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("driftline").setLevel(logging.INFO)
    args.handler(build_session(f"driftline {args.command}"), args)


def _run_stream(
    job_type: type[StreamJob], spark: SparkSession, args: argparse.Namespace
) -> None:
    settings = _settings_from_args(job_type, args)
    inputs = dict(args.input)
    if job_type is UnionSumJob:
        settings["feeds"] = tuple(inputs)
    job = job_type(spark, **settings)
    sources = {name: _source(job, location) for name, location in inputs.items()}
    if args.follow:
        query = job.start(**sources)
        while not query.awaitTermination(_GAUGE_INTERVAL_SECONDS):
            _print_gauges(job)
        return
    job.catch_up(**sources)
    if args.finish:
        job.finish()
    _print_gauges(job)
    if args.show:
        job.result().show(args.show, truncate=False)


def _source(job: StreamJob, location: str) -> Source:
    if location.startswith(_SOCKET):
        return read_socket_lines(job.spark, location.removeprefix(_SOCKET))
    if location.startswith(_WATCH_PREFIX):
        return job.entries_of(location.removeprefix(_WATCH_PREFIX))
    return location


def _print_gauges(job: StreamJob) -> None:
    for name, value in job.gauges().items():
        print(name, json.dumps(value.asDict()))


def _query(query: Query, spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(query(spark, args.data, **_settings_from_args(query, args)), args)


def _positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up positions by symbol in a trading job's state. The job may still be running."""
    _write_or_show(look_up_positions(spark, args.state, args.symbols.split(",")), args)


def _watch_positions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll a trading job's state for the given symbols' positions and append the results."""
    PositionWatcher(
        spark, args.state, args.symbols.split(","), args.output
    ).keep_polling(args.every_ms, args.polls)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List obsolete state directories from earlier runs that the job will never read again."""
    for folder in list_obsolete_state(Folder(spark, args.state)):
        print(folder.path)


def _bootstrap_trading(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay recorded lines in batch mode to build the initial state for `trading`."""
    TradingJob(spark, **_settings_from_args(TradingJob, args)).bootstrap(
        POSITION_LINES.read(spark, args.position_lines),
        BID_LINES.read(spark, args.bid_lines),
        args.handover,
    )


def _repair_enriched(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and list the incorrectly enriched trades of a stopped `enriched-table` job."""
    _write_or_show(
        EnrichedTableJob(spark, args.job_output).repair(
            CUSTOMER_UPDATES.read(spark, args.updates)
        ),
        args,
    )


def _upgrade_last_value(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the state of a stopped `last-value` job into a first state for `reading-changes`."""
    ReadingChangeJob(
        spark, **_settings_from_args(ReadingChangeJob, args)
    ).take_over_from(args.old_state)


def _merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of customer updates into a version history table."""
    CustomerHistory(spark, args.table).merge(CUSTOMER_UPDATES.read(spark, args.load))


def _merge_last_values(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of readings into a table of the latest value per sensor."""
    LastValueTable(spark, args.table).merge(OBSERVATIONS.read(spark, args.load))


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the current snapshot of a table that a job upserts into."""
    _write_or_show(KeyedTable.open(spark, args.table).read(), args)


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream an append-only output directory to the console, one micro-batch at a time."""
    stream_df = spark.readStream.schema(spark.read.parquet(args.table).schema).parquet(
        args.table
    )
    writer = stream_df.writeStream.format("console").options(
        truncate=False, numRows=args.show
    )
    writer = writer.option("checkpointLocation", scratch_path(spark, "tail"))
    (
        writer if args.follow else writer.trigger(availableNow=True)
    ).start().awaitTermination()


def _word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count words in a Parquet table's `text` column, text files or command-line arguments."""
    if args.text:
        text_df = create_text_df(spark, args.text)
    elif args.files:
        text_df = read_text_lines(spark, args.files)
    else:
        text_df = DOCUMENTS.read(spark, args.input)
    _write_or_show(count_words(text_df), args)


def _line_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the lines in a text file, or in all files under a directory."""
    print(format_line_count(count_lines(spark, args.input)))


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftline", description="Jobs over out-of-order event feeds."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Handler,
        *path_options: str,
        doc: str | None = None,
        parent=commands,
    ) -> argparse.ArgumentParser:
        doc = doc or inspect.getdoc(handler)
        command = parent.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(handler=handler)
        for option in path_options:
            command.add_argument(option, required=True, metavar="PATH")
        return command

    def add_output_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--output", metavar="PATH", help="write the rows to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=50, metavar="N", help="or else print so many"
        )
        return command

    query_command = commands.add_parser(
        "query", help="Run one of the named queries over a folder of recorded feeds."
    )
    query_subparsers = query_command.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in sorted(all_queries().items()):
        query_parser = add_output_options(
            add_command(
                name,
                partial(_query, query),
                "--data",
                doc=inspect.getdoc(query),
                parent=query_subparsers,
            )
        )
        _add_settings(query_parser, query)

    positions = add_output_options(add_command("positions", _positions, "--state"))
    positions.add_argument("--symbols", required=True, help="separated by commas")

    watch = add_command("watch-positions", _watch_positions, "--state", "--output")
    watch.add_argument("--symbols", required=True, help="separated by commas")
    watch.add_argument(
        "--every-ms", type=int, default=1000, help="default: %(default)s"
    )
    watch.add_argument("--polls", type=int, metavar="N", help="stop after so many")

    bootstrap = add_command(
        "bootstrap-trading", _bootstrap_trading, "--position-lines", "--bid-lines"
    )
    bootstrap.add_argument(
        "--handover", required=True, type=_moment, help="an ISO time, UTC by default"
    )
    _add_settings(bootstrap, TradingJob)

    input_group = add_output_options(
        add_command("word-count", _word_count)
    ).add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", metavar="PATH")
    input_group.add_argument("--files", metavar="PATH")
    input_group.add_argument("--text", nargs="+")

    tail = add_command("tail", _tail, "--table")
    tail.add_argument(
        "--follow", action="store_true", help="keep printing as rows are appended"
    )
    tail.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print of each batch"
    )

    add_command("superseded", _superseded, "--state")
    add_command("line-count", _line_count, "--input")
    add_command("merge-history", _merge_history, "--load", "--table")
    add_command("merge-last-values", _merge_last_values, "--load", "--table")
    add_output_options(add_command("table", _table, "--table"))
    add_output_options(
        add_command("repair-enriched", _repair_enriched, "--job-output", "--updates")
    )
    _add_settings(
        add_command("upgrade-last-value", _upgrade_last_value, "--old-state"),
        ReadingChangeJob,
    )

    for name, job_type in STREAM_JOBS.items():
        _add_stream_options(
            add_command(
                name, partial(_run_stream, job_type), doc=inspect.getdoc(job_type)
            ),
            job_type,
        )
    return parser


def _add_stream_options(
    command: argparse.ArgumentParser, job_type: type[StreamJob]
) -> None:
    input_names = "any names" if job_type is UnionSumJob else ", ".join(job_type.inputs)
    command.add_argument(
        "--input",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "SOURCE"),
        help=f"once for each of {input_names}: a Parquet file or folder, {_SOCKET}HOST:PORT for lines, "
        f"or {_WATCH_PREFIX}FOLDER for folder entries",
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when done",
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="no more input will come: write what waits",
    )
    command.add_argument(
        "--show", type=int, metavar="N", help="print so many rows of the result"
    )
    _add_settings(command, job_type)


def _get_setting_fields(target: Callable) -> Iterator[tuple[inspect.Parameter, type]]:
    """Return the CLI-configurable parameters of a job, settings dataclass or query, with their type hints."""
    hints = typing.get_type_hints(target)
    excluded = (
        ("spark", "data_dir", "output")
        if inspect.isfunction(target)
        else ("spark", "feeds")
    )
    return (
        (field, hints[name])
        for name, field in inspect.signature(target).parameters.items()
        if name not in excluded
    )


def _add_settings(command: argparse.ArgumentParser, target: Callable) -> None:
    for field, hint in _get_setting_fields(target):
        if dataclasses.is_dataclass(hint):
            _add_settings(command, hint)
        else:
            _add_option(command, field.name, hint, field.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    value_type = (typing.get_args(hint) or [hint])[0]
    if typing.get_origin(hint) is Callable:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
        default = f"{default.__module__}:{default.__name__}"
    elif value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": _moment if value_type is datetime else value_type}
    if typing.get_origin(hint) in (tuple, Sequence):
        kwargs["nargs"] = "+"
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=default, help="default: %(default)s")
    command.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _settings_from_args(target: Callable, args: argparse.Namespace) -> dict:
    return {
        field.name: (
            hint(**_settings_from_args(hint, args))
            if dataclasses.is_dataclass(hint)
            else vars(args)[field.name]
        )
        for field, hint in _get_setting_fields(target)
    }


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
