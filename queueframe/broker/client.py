"""The broker client protocol and per-task connection management."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

from queueframe.options import Options, get_required_option, text
from queueframe.tasks import register_pickle_by_value

register_pickle_by_value("queueframe")

log = logging.getLogger(__name__)


class BrokerUnavailable(Exception):
    """A task could not reach the broker, or lost its connection."""

    @classmethod
    def caused(cls, error: Exception) -> bool:
        """Return whether this exception type caused the given Spark job failure.

        Task exceptions reach the driver only as traceback text. Tracebacks also include indented source lines,
        so the class name is matched only at the start of a line.
        """
        return (
            re.search(rf"^[\w.]*{cls.__name__}: ", str(error), re.MULTILINE) is not None
        )


@dataclass(frozen=True)
class Connection:
    """Connection settings for one task. If `url` is unset, the client uses its default."""

    url: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    client_id: str | None = None
    task: int = 0

    @property
    def unique_id(self) -> str | None:
        """The client id with a task suffix (except for task 0), for brokers that allow one connection per id."""
        return (
            f"{self.client_id}-{self.task}"
            if self.client_id and self.task
            else self.client_id
        )


class Client(Protocol):
    """An open broker connection. Implementations signal an outage by raising `ConnectionError`."""

    def receive(
        self, source: str, limit: int, timeout_ms: int
    ) -> Sequence[Mapping[str, Any]]:
        """Return up to `limit` messages from `queue://name` or `topic://name`, or an empty sequence on timeout.

        Each message is keyed by the stored message columns. `message_id`, `queue`, `body_kind` and
        `enqueued_at` are required and must be stable across redeliveries.
        After a full batch, a receiver may call this again before storing and acknowledging that batch.
        """

    def acknowledge(self) -> None:
        """Acknowledge all messages received on this connection."""

    def send(self, destination: str, body: str) -> None:
        """Send one text message."""

    def close(self) -> None:
        """Flush pending sends and disconnect. The broker requeues unacknowledged messages."""


Provider = Callable[[Connection], Client]


@dataclass(frozen=True)
class Broker:
    """A client provider and its settings. It holds no open connection, so it can be serialized to executors."""

    provider: Provider
    settings: Connection

    @classmethod
    def from_options(
        cls,
        options: Options,
        providers: Mapping[str, Provider],
        default_client_id: str | None = None,
    ) -> Broker:
        """Build a broker from `connection` (the provider name), `brokerUrl`, `username`, `password` and `clientId`."""
        name = get_required_option(options, "connection")
        if name not in providers:
            raise ValueError(
                f"Unknown provider {name!r}; the known ones are {sorted(providers)}"
            )
        username = text(options, "username")
        password = text(options, "password")
        if not (username and password):
            log.info(
                "Connecting anonymously, since not both a user name and a password are set"
            )
            username = password = None
        url = text(options, "brokerUrl") or None
        client_id = text(options, "clientId") or default_client_id
        return cls(providers[name], Connection(url, username, password, client_id))

    @contextmanager
    def connect(self, task: int) -> Iterator[Client]:
        """Open a client for one task using the job's client id, and always close it on exit."""
        try:
            client = self.provider(replace(self.settings, task=task))
            try:
                yield client
            finally:
                client.close()
        except ConnectionError as error:
            raise BrokerUnavailable(str(error)) from error


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff for reconnects: the delay doubles after each failure, up to a maximum."""

    first_seconds: float = 0.5
    longest_seconds: float = 60.0

    def seconds(self, consecutive_failures: int) -> float:
        """Return the delay in seconds after the given number of consecutive failures."""
        return min(
            self.first_seconds * 2 ** min(consecutive_failures - 1, 32),
            self.longest_seconds,
        )
