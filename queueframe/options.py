"""Parse reader and writer options. Keys are case-insensitive; values are case-sensitive."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from queueframe.destinations import (
    DEFAULT_TOPIC,
    QUEUE,
    TOPIC,
    Destination,
    queue,
    topic,
)

log = logging.getLogger(__name__)

Options = Mapping[str, object]

# Defaults for `receiver.timeout`, `readInterval` and a stream writer's `clientId`.
RECEIVER_TIMEOUT_MS = 3000
READ_INTERVAL_MS = 1000
SINK_CLIENT_ID = "client000"


@dataclass(frozen=True)
class SourceOptions:
    """Configuration for reading from a queue or topic.

    `idle_ms` is the idle timeout for a batch read (0 waits indefinitely) and the polling interval for
    a stream. Either `max_files` or `max_bytes` may limit the micro-batch size. `max_unhandled_bytes`
    limits the backlog that a live stream stores ahead of its handler.
    """

    destination: Destination
    acknowledge: bool = False
    client_id: str | None = None
    idle_ms: int = RECEIVER_TIMEOUT_MS
    max_files: int | None = None
    max_bytes: int | None = None
    max_unhandled_bytes: int | None = None

    @classmethod
    def for_batch(cls, options: Options) -> SourceOptions:
        """Parse `queue` (required), `acknowledge`, `clientId` and `receiver.timeout`."""
        return cls(
            destination=queue(get_required_option(options, "queue")),
            acknowledge=_get_bool_option(options, "acknowledge"),
            client_id=text(options, "clientId") or None,
            idle_ms=_get_int_option(options, "receiver.timeout", RECEIVER_TIMEOUT_MS),
        )

    @classmethod
    def for_stream(cls, options: Options) -> SourceOptions:
        """Parse the source, `acknowledge`, `clientId`, `readInterval` and the size limits.

        Specify the source with `mqSrcType` and `mqSrcName`, or with either `queue` or `topic` as shorthand.
        """
        return cls(
            destination=_parse_stream_source(options),
            acknowledge=_get_bool_option(options, "acknowledge"),
            client_id=text(options, "clientId") or None,
            idle_ms=_get_int_option(options, "readInterval", READ_INTERVAL_MS),
            max_files=_get_int_option(options, "maxFilesPerTrigger", None),
            max_bytes=_get_int_option(options, "maxBytesPerTrigger", None),
            max_unhandled_bytes=_get_int_option(options, "maxUnhandledBytes", None),
        )

    @classmethod
    def for_broker(cls, options: Options) -> SourceOptions:
        """Parse a source as for a stream, but with `receiver.timeout`, and acknowledging unless told not to."""
        return replace(
            cls.for_stream(options),
            acknowledge=_get_bool_option(options, "acknowledge", default=True),
            idle_ms=_get_int_option(options, "receiver.timeout", RECEIVER_TIMEOUT_MS),
        )


def sink_destination(options: Options) -> Destination:
    """Resolve a stream writer's destination in order of precedence: `topic`, `queue`, then the default topic."""
    for kind in (TOPIC, QUEUE):
        if name := text(options, kind):
            return Destination(kind, name)
    log.warning(
        "Neither 'topic' nor 'queue' is set; publishing to the topic %r", DEFAULT_TOPIC
    )
    return topic(DEFAULT_TOPIC)


def text(options: Options, key: str) -> str:
    """Return an option's value as a string, or an empty string if it is not set."""
    values = [value for name, value in options.items() if name.lower() == key.lower()]
    return "" if not values or values[-1] is None else str(values[-1])


def get_required_option(options: Options, key: str) -> str:
    """Return an option's value, raising `ValueError` if it is missing or empty."""
    if value := text(options, key):
        return value
    raise ValueError(f"The option {key!r} is required")


def _parse_stream_source(options: Options) -> Destination:
    sources = {
        Destination(kind, name)
        for kind in (QUEUE, TOPIC)
        if (name := text(options, kind))
    }
    if kind := text(options, "mqSrcType"):
        sources.add(
            Destination(kind, text(options, "mqSrcName") or text(options, kind))
        )
    if not sources:
        raise ValueError(
            "The option 'mqSrcType' is required: exactly 'queue' or 'topic'"
        )
    if len(sources) > 1:
        raise ValueError(
            f"The options name several sources: {sorted(source.uri for source in sources)}"
        )
    return sources.pop()


def _get_bool_option(options: Options, key: str, default: bool = False) -> bool:
    value = (text(options, key) or str(default)).lower()
    if value not in ("true", "false"):
        raise ValueError(f"The option {key!r} is 'true' or 'false', not {value!r}")
    return value == "true"


def _get_int_option(options: Options, key: str, default: int | None) -> int | None:
    value = text(options, key)
    if value and not value.isdecimal():
        raise ValueError(
            f"The option {key!r} is a whole number of at least 0, not {value!r}"
        )
    return int(value) if value else default
