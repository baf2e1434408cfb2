"""Command-line interface: `python -m queueframe <command>`."""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession

from queueframe.broker.client import Provider
from queueframe.broker.ingest import ingest
from queueframe.broker.receiver import LiveTableReceiver
from queueframe.broker.relay import LiveRelay
from queueframe.catalog import jobs
from queueframe.destinations import topic
from queueframe.session import build_session
from queueframe.sources.tables import open_store
from queueframe.storage.compaction import TARGET_FILE_BYTES
from queueframe.storage.store import MessageStore
from queueframe.streaming.alarms import AlarmRule, TelemetryAlarms
from queueframe.streaming.monitor import BatchMonitor
from queueframe.streaming.receiver import Receiver
from queueframe.streaming.relay import TopicRelay
from queueframe.streaming.telemetry import TELEMETRY

log = logging.getLogger(__name__)

# An option value of the form `env:NAME` is read from the environment, which keeps passwords out of process lists.
_ENV_PREFIX = "env:"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("queueframe").setLevel(logging.INFO)
    try:
        args.command(args)
    except ValueError as exc:
        parser.error(str(exc))


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:26} {job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    result_df = jobs()[args.job](_session(args), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


def _run_monitor(args: argparse.Namespace) -> None:
    monitor = BatchMonitor(_store(args), dict(args.option), args.folder)
    _stream(monitor, args)
    monitor.totals().show()


def _relay(args: argparse.Namespace) -> None:
    _stream(TopicRelay(_store(args), dict(args.option), args.topic, args.folder), args)


def _run_alarms(args: argparse.Namespace) -> None:
    rule = AlarmRule(args.metric, args.opens_at, args.closes_at)
    store = _store(args)
    job = TelemetryAlarms(
        store.stream(topic(args.readings)), store, args.topic, rule, args.folder
    )
    job.start(f"{args.seconds} seconds" if args.follow else None).awaitTermination()
    job.alarms().filter("closed_at IS NULL").show()


def _run_ingest(args: argparse.Namespace) -> None:
    log.info(
        "Stored %d messages",
        ingest(_store(args), dict(args.option), _load_providers(args), args.receivers),
    )


def _receive(args: argparse.Namespace) -> None:
    receiver = LiveTableReceiver(
        _session(args),
        dict(args.option),
        _load_providers(args),
        args.folder,
        args.receivers,
    )
    log.info("Appending the messages to %s", receiver.delivered.path)
    receiver.run(args.until_idle)


def _run_compaction(args: argparse.Namespace) -> None:
    store = _store(args)
    log.info("Replaced %d files by %d", *store.compact(args.file_mib << 20))
    print(*store.superseded(), sep="\n")


def _run_live_relay(args: argparse.Namespace) -> None:
    source = dict(args.option)
    target = dict(args.target)
    LiveRelay(
        _session(args),
        source,
        target,
        _load_providers(args),
        args.folder,
        args.receivers,
    ).run(args.until_idle)


def _stream(receiver: Receiver, args: argparse.Namespace) -> None:
    (receiver.follow() if args.follow else receiver.start()).awaitTermination()


def _session(args: argparse.Namespace) -> SparkSession:
    return build_session("queueframe", args.master)


def _store(args: argparse.Namespace) -> MessageStore:
    spark = _session(args)
    return (
        open_store(spark, args.data, args.store)
        if args.data
        else MessageStore(spark, args.store)
    )


def _load_providers(args: argparse.Namespace) -> dict[str, Provider]:
    return {name: pkgutil.resolve_name(factory) for name, factory in args.provider}


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{argument!r} is not KEY=VALUE")
    if not value.startswith(_ENV_PREFIX):
        return key, value
    if (env_var := value.removeprefix(_ENV_PREFIX)) not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable {env_var} is not set"
        )
    return key, os.environ[env_var]


def _parse_decimal(argument: str) -> Decimal:
    try:
        return Decimal(argument)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{argument!r} is not a number") from None


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    source_args, store_args, stream_args, broker_args, spool_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source_args.add_argument(
        "-o",
        "--option",
        help="a source option, such as mqSrcType=queue",
        **key_value_kwargs,
    )
    store_args.add_argument(
        "--store", required=True, help="root folder of the message store"
    )
    store_args.add_argument(
        "--data", help="a data folder whose messages and acks the store starts with"
    )
    stream_args.add_argument(
        "--folder",
        help="where the job keeps its position and tables; reuse it to resume",
    )
    stream_args.add_argument(
        "--follow", action="store_true", help="keep running after catching up"
    )
    broker_args.add_argument(
        "--provider",
        help="a client factory, such as mine=my_package.clients:connect",
        **key_value_kwargs,
    )
    broker_args.add_argument(
        "--receivers", type=int, help="number of parallel connections to the source"
    )
    spool_args.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its spools, position and tables",
    )
    spool_args.add_argument(
        "--until-idle",
        action="store_true",
        help="stop once there is nothing left to receive",
    )

    parser = argparse.ArgumentParser(
        prog="queueframe", description="Message queues and topics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: object, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs, "list the ready-made jobs")
    run = add_command("run", _run_job, "run a ready-made job on a data folder")
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data", help="folder of <table>.parquet files or folders")
    run.add_argument(
        "--out", help="write the result here as Parquet instead of showing it"
    )
    add_command(
        "monitor",
        _run_monitor,
        "show and audit each micro-batch of a queue or topic",
        source_args,
        store_args,
        stream_args,
    )
    relay = add_command(
        "relay",
        _relay,
        "republish a queue or subscription on a topic",
        source_args,
        store_args,
        stream_args,
    )
    relay.add_argument("--topic", required=True)
    alarms = add_command(
        "alarms",
        _run_alarms,
        "publish alarms on sensor readings and show the open ones",
        store_args,
        stream_args,
    )
    alarms.add_argument(
        "--readings",
        default=TELEMETRY.name,
        help="the topics of device,metric,value bodies",
    )
    alarms.add_argument(
        "--topic", default="alarms", help="where new, changed and withdrawn alarms go"
    )
    alarms.add_argument("--metric", default=AlarmRule.metric)
    alarms.add_argument("--opens-at", type=_parse_decimal, default=AlarmRule.opens_at)
    alarms.add_argument("--closes-at", type=_parse_decimal, default=AlarmRule.closes_at)
    alarms.add_argument(
        "--seconds",
        type=int,
        default=60,
        help="time between micro-batches with --follow",
    )
    add_command(
        "ingest",
        _run_ingest,
        "land a live broker's messages in a store",
        source_args,
        store_args,
        broker_args,
    )
    compact = add_command(
        "compact",
        _run_compaction,
        "merge a store's small files and print those no longer needed",
        store_args,
    )
    compact.add_argument(
        "--file-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="size of a file before compression",
    )
    add_command(
        "receive",
        _receive,
        "stream a live queue or subscription into a table",
        source_args,
        broker_args,
        spool_args,
    )
    live_relay = add_command(
        "live-relay",
        _run_live_relay,
        "relay between two live brokers",
        source_args,
        broker_args,
        spool_args,
    )
    live_relay.add_argument(
        "-t",
        "--target",
        help="an option of the target, such as topic=copies",
        **key_value_kwargs,
    )
    return parser
