"""Fake broker clients that record their activity on disk so tests can inspect it."""

import json
import os
import signal
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from queueframe.broker.client import Connection
from queueframe.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class FakeBroker:
    """Client provider with fault injection. The connection for task n serves messages from `backlogs[n]`.

    Calls listed in `outages` raise ConnectionError and calls listed in `deaths` kill the process, once per entry.
    Sending a body equal to `refused` always fails. If `patient` is set, an empty receive blocks for the full timeout.
    """

    folder: Path
    backlogs: list[list[dict]] = field(default_factory=list)
    outages: tuple[str, ...] = ()
    watched: Path | None = None
    refused: str | None = None
    patient: bool = False
    deaths: tuple[str, ...] = ()

    def __call__(self, connection: Connection) -> "_Client":
        return _Client(self, connection)

    def calls(self, task_id: int = 0) -> list[list]:
        log_path = self.folder / f"{task_id}.jsonl"
        return (
            [json.loads(line) for line in log_path.read_text().split("\n")[:-1]]
            if log_path.exists()
            else []
        )

    def call_names(self, task_id: int = 0) -> list[str]:
        return [call[0] for call in self.calls(task_id)]

    def sent(self) -> list[tuple[str, str]]:
        task_ids = [int(log_path.stem) for log_path in self.folder.glob("*.jsonl")]
        return sorted(
            tuple(call[1:])
            for task_id in task_ids
            for call in self.calls(task_id)
            if call[0] == "send"
        )


class _Client:
    def __init__(self, broker: FakeBroker, connection: Connection) -> None:
        self._broker, self._task = broker, connection.task
        self._position = max(
            (call[1] for call in broker.calls(self._task) if call[0] == "acknowledge"),
            default=0,
        )
        self._note(
            "connect",
            connection.url,
            connection.username,
            connection.password,
            connection.unique_id,
        )

    def receive(self, source: str, limit: int, timeout_ms: int) -> list[dict]:
        self._note("receive", source, timeout_ms)
        messages = self._broker.backlogs[self._task][
            self._position : self._position + limit
        ]
        self._position += len(messages)
        if self._broker.patient and not messages:
            time.sleep(timeout_ms / 1000)
        return messages

    def acknowledge(self) -> None:
        n_files = (
            len(list(self._broker.watched.rglob("[!.]*.parquet")))
            if self._broker.watched
            else None
        )
        self._note("acknowledge", self._position, n_files)

    def send(self, destination: str, body: str) -> None:
        if body == self._broker.refused:
            raise ConnectionError(f"refusing {body}")
        self._note("send", destination, body)

    def close(self) -> None:
        self._note("close")

    def _note(self, call_name: str, *details: object) -> None:
        n_failures = self._broker.calls(self._task).count(["failed", call_name])
        should_fail = n_failures < (self._broker.outages + self._broker.deaths).count(
            call_name
        )
        self._broker.folder.mkdir(exist_ok=True)
        with (self._broker.folder / f"{self._task}.jsonl").open("a") as log_file:
            print(
                json.dumps(
                    ["failed", call_name] if should_fail else [call_name, *details]
                ),
                file=log_file,
            )
        if should_fail and call_name in self._broker.deaths:
            os.kill(os.getpid(), signal.SIGKILL)
        if should_fail:
            raise ConnectionError(f"outage during {call_name}")


@dataclass(frozen=True)
class FakeTopic:
    """Topic client provider. Only durable subscribers (those with a client ID) retain unacknowledged messages."""

    folder: Path

    def __call__(self, connection: Connection) -> "_Subscriber":
        return _Subscriber(self, connection.client_id)

    def publish(self, *message_ids: str) -> None:
        for message_id in message_ids:
            (self.folder / f"{message_id}.message").touch()

    def published(self) -> set[str]:
        return {path.stem for path in self.folder.glob("*.message")}

    def count(self, event: str) -> int:
        return len(list(self.folder.glob(f"*.{event}")))


class _Subscriber:
    def __init__(self, topic: FakeTopic, client_id: str | None) -> None:
        self._topic, self._name = topic, uuid.uuid4().hex
        self._position = topic.folder / f"{client_id or self._name}.position"
        self._passed = (
            set(json.loads(self._position.read_text()))
            if self._position.exists()
            else topic.published()
        )
        self.acknowledge()
        (topic.folder / f"{self._name}.connected").touch()

    def receive(self, source: str, limit: int, timeout_ms: int) -> list[dict]:
        time.sleep(timeout_ms / 1000)
        new_ids = sorted(self._topic.published() - self._passed)[:limit]
        self._passed.update(new_ids)
        body_kinds = {
            msg_id: "bytes" if msg_id.startswith("blob") else "text"
            for msg_id in new_ids
        }
        return [
            {
                "message_id": msg_id,
                "queue": source,
                "body_kind": body_kinds[msg_id],
                "enqueued_at": 0,
            }
            for msg_id in new_ids
        ]

    def acknowledge(self) -> None:
        self._position.write_text(json.dumps(sorted(self._passed)))

    def close(self) -> None:
        (self._topic.folder / f"{self._name}.closed").touch()
