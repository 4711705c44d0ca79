"""Run the bike fleet's batch jobs and streaming services."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalgrid import models, plans, streaming
from pedalgrid.functions import clock, wire
from pedalgrid.session import build_session
from pedalgrid.sources import files, tables
from pedalgrid.sources.folders import scratch_scope
from pedalgrid.sources.topics import read_folder_stream, open_topics
from pedalgrid.streaming import (
    chain,
    chat,
    feeds,
    fleet,
    ingest,
    matching,
    requests,
    views,
)
from pedalgrid.streaming.service import Service

_TOPIC_INPUT = "topic_messages"
# Service name -> (service class, input stream names).
SERVICES = {
    "archive": (ingest.TopicArchive, [_TOPIC_INPUT]),
    "availability": (views.AvailabilityService, [_TOPIC_INPUT]),
    "bike-alerts": (fleet.BikeAlerts, ["bike_locations", "match_notices"]),
    "cell-supply": (fleet.CellSupply, ["bike_locations", "match_notices"]),
    "chat-bubbles": (chat.ChatBubbles, ["chat_messages"]),
    "conversations": (chat.RoomConversations, ["chat_messages"]),
    "decode": (feeds.TopicDecoder, [_TOPIC_INPUT]),
    "demand": (requests.DemandWindows, ["bike_requests"]),
    "gate": (requests.TopicGate, [_TOPIC_INPUT]),
    "gateway": (ingest.UiGateway, ["ui_messages"]),
    "held-bikes": (views.HeldBikeService, ["bike_locations", "match_notices"]),
    "holdings": (chain.Holdings, [_TOPIC_INPUT]),
    "immediate-matcher": (
        matching.ImmediateMatcher,
        ["bike_locations", "bike_requests"],
    ),
    "inventory": (views.InventoryService, [_TOPIC_INPUT]),
    "outcomes": (requests.RequestOutcomes, ["bike_requests", "match_notices"]),
    "page-feed": (feeds.PageFeed, [_TOPIC_INPUT, "presence_events"]),
    "presence": (views.PresenceService, ["presence_events"]),
    "request-gate": (requests.RequestGate, ["bike_requests"]),
    "rooms": (views.RoomService, ["room_events", "presence_events"]),
    "surges": (requests.SurgeAlerts, ["bike_requests"]),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that take ``(spark, data_dir)``, excluding input readers."""
    jobs = {}
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and not name.startswith(("_", "read")):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalgrid", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs for `run`")
    address_help = "kafka://HOST:PORT, or a folder with one folder per topic"

    run_parser = subparsers.add_parser("run", help="run a job over stored tables")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument("output", help="the folder for the job's tables")
    run_parser.add_argument(
        "--only-date", metavar="YYYY-MM-DD", help="for daily jobs: the one date to run"
    )
    run_parser.add_argument(
        "--moment",
        metavar="'YYYY-MM-DD HH:MM:SS'",
        help="for the map's snapshot: the moment to show",
    )
    run_parser.add_argument(
        "--destination", help=f"for jobs that publish: {address_help}"
    )
    run_parser.set_defaults(action=_run)

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--state",
        required=True,
        help="the folder for checkpoint, state and output; resumed if in use",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after the input that is there now"
    )
    stream_parser.add_argument(
        "--flush",
        action="store_true",
        help="with --once: the input has ended, so hold nothing back",
    )
    stateful_parser = argparse.ArgumentParser(add_help=False, parents=[stream_parser])
    stateful_parser.add_argument(
        "--inventory", help="a folder of saved inventory files to start from"
    )
    stateful_parser.add_argument(
        "--delay",
        type=_micros,
        metavar="SECONDS",
        help="how long to wait for rows out of order",
    )

    match_parser = subparsers.add_parser(
        "match",
        parents=[stateful_parser],
        help="answer each request with the nearest free bike",
    )
    for name in ("location_topic", "request_topic", "result_topic"):
        match_parser.add_argument(name)
    match_parser.add_argument("source", help=address_help)
    match_parser.add_argument(
        "--by-ts",
        action="store_true",
        help="batch messages by their ts instead of their arrival",
    )
    match_parser.set_defaults(action=_match)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[stream_parser],
        help="publish the records of feed files to a topic",
    )
    ingest_parser.add_argument("feed", choices=files.RECORD_TYPE_BY_FEED)
    ingest_parser.add_argument("folder", help="where the files arrive")
    ingest_parser.add_argument("topic")
    ingest_parser.add_argument("destination", help=address_help)
    ingest_parser.set_defaults(action=_ingest)

    serve_parser = subparsers.add_parser(
        "serve", parents=[stateful_parser], help="run any other streaming service"
    )
    serve_parser.add_argument("service", choices=SERVICES)
    serve_parser.add_argument(
        "source",
        help=f"{address_help}; for decoded logs, a folder with one folder per log",
    )
    serve_parser.add_argument(
        "--topics",
        nargs="+",
        default=list(wire.RECORD_TYPE_BY_TOPIC),
        help="the topics to subscribe to",
    )
    serve_parser.add_argument(
        "--logs", help="the folder of the decoded logs, if that is not the source"
    )
    serve_parser.add_argument(
        "--destination", help=f"for services that publish: {address_help}"
    )
    serve_parser.add_argument(
        "--topic", help="for the gates and the page feed: the topic to publish to"
    )
    serve_parser.set_defaults(action=_serve)
    return parser


def _micros(seconds: str) -> int:
    return round(float(seconds) * clock.SECOND)


def _validate_options(target: Callable, **options) -> dict:
    """Return the options the user provided, exiting if any is not a parameter of ``target``."""
    provided = {name: value for name, value in options.items() if value is not None}
    for name in provided.keys() - inspect.signature(target).parameters.keys():
        raise SystemExit(
            f"--{name.replace('_', '-')} doesn't apply to {target.__name__}"
        )
    return provided


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = _validate_options(
        job, only_date=args.only_date, moment=args.moment, destination=args.destination
    )
    with scratch_scope(spark):
        if "output" in inspect.signature(job).parameters:
            job(spark, args.data_dir, args.output, **options).show(truncate=40)
        else:
            job(spark, args.data_dir, **options).write.parquet(
                f"{args.output}/{args.job}"
            )


def _match(spark: SparkSession, args: argparse.Namespace) -> None:
    topics = open_topics(spark, args.source, args.state)
    topic_names = {
        name: getattr(args, name)
        for name in ("location_topic", "request_topic", "result_topic")
    }
    service_cls = matching.MatchingService if args.by_ts else matching.ArrivalMatcher
    service = service_cls(spark, args.state, args.delay or 0, topics, **topic_names)
    _load_inventory(service, args.inventory)
    _run_until_stopped(
        service, [topics.subscribe([args.location_topic, args.request_topic])], args
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    destination = open_topics(spark, args.destination, args.state)
    service = ingest.FileIngest(spark, args.state, args.feed, args.topic, destination)
    _run_until_stopped(
        service, [files.read_folder(spark.readStream, args.folder)], args
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    service_cls, input_names = SERVICES[args.service]
    destination = args.destination and open_topics(spark, args.destination, args.state)
    service = service_cls(
        spark,
        args.state,
        **_validate_options(
            service_cls, delay=args.delay, destination=destination, topic=args.topic
        ),
    )
    _load_inventory(service, args.inventory)

    def open_stream(name: str) -> DataFrame:
        if name == _TOPIC_INPUT:
            return open_topics(spark, args.source, args.state).subscribe(args.topics)
        return read_folder_stream(
            spark, f"{args.logs or args.source}/{name}", tables.SCHEMAS[name]
        )

    _run_until_stopped(service, list(map(open_stream, input_names)), args)


def _load_inventory(service: Service, inventory_dir: str | None) -> None:
    if inventory_dir is None:
        return
    if not hasattr(service, "open_with"):
        raise SystemExit(f"--inventory doesn't apply to {type(service).__name__}")
    service.open_with(files.read_inventory(service.spark, inventory_dir))


def _run_until_stopped(
    service: Service, streams: Sequence[DataFrame], args: argparse.Namespace
) -> None:
    if args.once:
        service.catch_up(*streams)
        if args.flush:
            service.finish()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    service.run(*streams, stop=stop_event)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:27}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in discover_jobs().items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pedalgrid").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession()
        or build_session(f"pedalgrid {args.command}", args.local),
        args,
    )
