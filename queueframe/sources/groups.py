"""Consumer groups with dynamic membership, coordinated through a shared folder with no external service."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.destinations import folder_name
from queueframe.messages import IS_TEXT, MESSAGE_SCHEMA, to_envelope, exclude_messages
from queueframe.options import Options, SourceOptions
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import empty_frame, run_in_background, run_in_parallel

log = logging.getLogger(__name__)

# Transforms a shard's envelopes into output rows.
Transform = Callable[[DataFrame], DataFrame]

_NO_OWNER = "nobody"
_REVOKED = "_revoked"
_RENEWALS_PER_LEASE = 4


class Claim(NamedTuple):
    """The shard assigned to one consumer (`reader`) in one assignment round (`deal`)."""

    deal: int
    reader: int

    @property
    def path(self) -> str:
        return f"deal={self.deal}/reader={self.reader}"


class ConsumerGroup:
    """Consumers with numeric ids that read and acknowledge the configured queue, from one or more applications.

    A consumer stays a member as long as it renews its lease. The member with the lowest id is the leader: it
    partitions all pending messages across the members and starts a new assignment round once every shard is
    finalized. A shard is finalized by a single rename to its output path: either its owner commits the output, or
    another consumer revokes it because the owner's lease has expired. Only one can succeed, so a consumer that was
    merely slow cannot write duplicate output. Revoked shards are reassigned in the next round.

    Messages are acknowledged after their output is committed, by another consumer if the owner fails in between.
    Non-text messages are quarantined and remain unacknowledged. Lease expiry uses each application's own `clock`.
    """

    def __init__(
        self,
        store: MessageStore,
        options: Options,
        folder: str,
        lease_seconds: float = 60.0,
        poll_seconds: float = 0.2,
        clock: Callable[[], float] = time.time,
    ) -> None:
        self.store = store
        self.source = SourceOptions.for_batch(options)
        self.folder = folder
        self.quarantine = Quarantine(store.spark, f"{folder}/quarantine")
        self._lease_seconds = lease_seconds
        self._poll_seconds = poll_seconds
        self._clock = clock
        self._files = HadoopFileSystem(store.spark, folder)

    def join(self, consumer_id: int) -> None:
        """Join the group or renew the lease. A new member is assigned shards starting with the next round."""
        self._files.stamp(
            f"{self.folder}/members/{consumer_id}", self._clock() + self._lease_seconds
        )

    def leave(self, consumer_id: int) -> None:
        """Expire the lease immediately so that other members can take over without waiting."""
        self._files.stamp(f"{self.folder}/members/{consumer_id}", 1)

    def members(self) -> list[int]:
        """Return the ids of consumers with unexpired leases."""
        now = self._clock()
        known_ids = sorted(map(int, self._files.names(f"{self.folder}/members/*")))
        return [
            consumer_id
            for consumer_id in known_ids
            if self._files.stamp_of(f"{self.folder}/members/{consumer_id}") > now
        ]

    def drain(
        self, consumer_id: int, transform: Transform = lambda envelopes: envelopes
    ) -> None:
        """Consume until a round finds no pending text messages. Leave the group on completion or failure."""
        first_new_round = self._last_deal() + 1
        with self._membership(consumer_id):
            while True:
                round_id = self._last_deal()
                if claim := self.take(consumer_id):
                    self.finish(claim, transform(self.envelopes(claim)))
                elif round_id >= first_new_round and not self._claims(round_id):
                    return
                elif not (self.members()[:1] == [consumer_id] and self.deal()):
                    time.sleep(self._poll_seconds)

    def drain_together(
        self,
        consumer_ids: Sequence[int],
        transform: Transform = lambda envelopes: envelopes,
    ) -> None:
        """Run `drain` for several consumers in parallel. All of them join before the first round."""
        for consumer_id in consumer_ids:
            self.join(consumer_id)
        run_in_parallel(
            self.store.spark,
            *(
                partial(self.drain, consumer_id, transform)
                for consumer_id in consumer_ids
            ),
        )

    def deal(self) -> bool:
        """Recover the shards of expired members, then start a new round unless a member is still processing.

        Returns True if there is a new round.
        """
        last_round = self._last_deal()
        members = self.members()
        claims = self._claims(last_round)
        if not (
            members
            and all([self._settle(claim, claim.reader in members) for claim in claims])
        ):
            return False
        if revoked := [claim for claim in claims if self._is_revoked(claim)]:
            pending = self._messages(*revoked)
        else:
            destination = self.source.destination
            pending = exclude_messages(
                self.store.messages(destination), self.store.acks(destination)
            )
        # Salt the hash with the round number so that a revoked shard is spread across any number of remaining members.
        member_index = F.pmod(
            F.xxhash64("message_id", F.lit(last_round)), F.lit(len(members))
        ).cast("int")
        owner = F.when(
            F.expr(IS_TEXT), F.lit(list(map(str, members)))[member_index]
        ).otherwise(_NO_OWNER)

        def write_assignments(folder: str) -> None:
            pending.withColumn("reader", owner).write.partitionBy("reader").parquet(
                folder
            )
            if self._files.exists(non_text_path := f"{folder}/reader={_NO_OWNER}"):
                self.quarantine.add_new(
                    self.store.spark.read.schema(MESSAGE_SCHEMA).parquet(non_text_path),
                    NOT_TEXT,
                )

        self._put_first(f"{self.folder}/deals/deal={last_round + 1}", write_assignments)
        return True

    def take(self, consumer_id: int) -> Claim | None:
        """Return the consumer's claim in the latest round, or None if it has no shard or the shard is finalized."""
        claim = Claim(self._last_deal(), consumer_id)
        if claim not in self._claims(claim.deal):
            return None
        if not self._files.exists(self._output(claim)):
            return claim
        # The consumer may have restarted between committing its output and acknowledging.
        self._settle(claim, is_at_work=False)
        return None

    def envelopes(self, claim: Claim) -> DataFrame:
        return to_envelope(self._messages(claim))

    def finish(self, claim: Claim, output: DataFrame) -> bool:
        """Commit a shard's output, then acknowledge its messages. If it was revoked, do neither and return False."""
        if not self._put_first(self._output(claim), output.write.parquet):
            log.warning(
                "Reader %d has lost its share of deal %d to the others",
                claim.reader,
                claim.deal,
            )
            return False
        self._acknowledge(claim)
        return True

    def outputs(self, schema: str) -> DataFrame:
        """Read the output of all consumers using `schema`, plus the `deal` and `reader` partition columns."""
        schema = f"{schema}, deal int, reader int"
        folder = f"{self.folder}/outputs"
        reader = self.store.spark.read.schema(schema)
        return (
            reader.parquet(folder)
            if self._files.exists(folder)
            else empty_frame(self.store.spark, schema)
        )

    def superseded(self) -> list[str]:
        """Return the message paths of completed rounds, which the caller can delete."""
        finalized_claims = (
            claim
            for round_id in range(self._last_deal())
            for claim in self._claims(round_id)
        )
        return [f"{self.folder}/deals/{claim.path}" for claim in finalized_claims]

    @contextmanager
    def _membership(self, consumer_id: int) -> Iterator[None]:
        stop_event = Event()

        def renew_lease() -> None:
            while not stop_event.wait(self._lease_seconds / _RENEWALS_PER_LEASE):
                self.join(consumer_id)

        self.join(consumer_id)
        heartbeat = run_in_background(renew_lease)
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.result()
            self.leave(consumer_id)

    def _settle(self, claim: Claim, is_at_work: bool) -> bool:
        """Return whether a shard is finalized, first revoking or acknowledging it if its owner is inactive."""
        if self._is_revoked(claim) or self._files.exists(
            f"{self.folder}/acknowledged/{claim.path}"
        ):
            return True
        if is_at_work:
            return False
        if self._put_first(
            self._output(claim), lambda folder: self._files.mark(f"{folder}/{_REVOKED}")
        ):
            log.warning(
                "Reader %d is lost; its share of deal %d goes to the others",
                claim.reader,
                claim.deal,
            )
        elif not self._is_revoked(claim):
            self._acknowledge(claim)
        return True

    def _acknowledge(self, claim: Claim) -> None:
        client_id = F.lit(f"{self.source.client_id or 'reader'}-{claim.reader}")
        part = f"{folder_name(self.folder)}.{claim.deal}_{claim.reader}"
        self.store.acknowledge(
            self._messages(claim).withColumn("client_id", client_id),
            part,
            self.source.destination,
        )
        self._files.mark(f"{self.folder}/acknowledged/{claim.path}")

    def _put_first(self, path: str, write_fn: Callable[[str], object]) -> bool:
        """Write a staging folder with `write_fn` and rename it to `path`. Return False if another commit came first."""
        if self._files.exists(path):
            return False
        token = f"_{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/staging/{token}"
        try:
            write_fn(staging_path)
            self._files.mark(f"{staging_path}/{token}_won")
            # A rename that loses the race nests this folder in the winner's, where its `_` prefix hides it from reads.
            self._files.move(staging_path, path)
        except OSError:
            if not self._files.exists(path):
                raise
        finally:
            self._files.discard(staging_path)
        return self._files.exists(f"{path}/{token}_won")

    def _last_deal(self) -> int:
        return max(
            (
                int(name.partition("=")[2])
                for name in self._files.names(f"{self.folder}/deals/*")
            ),
            default=-1,
        )

    def _claims(self, round_id: int) -> list[Claim]:
        owners = (
            name.partition("=")[2]
            for name in self._files.names(
                f"{self.folder}/deals/deal={round_id}/reader=*"
            )
        )
        return [Claim(round_id, int(owner)) for owner in owners if owner != _NO_OWNER]

    def _messages(self, *claims: Claim) -> DataFrame:
        paths = (f"{self.folder}/deals/{claim.path}" for claim in claims)
        return self.store.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def _output(self, claim: Claim) -> str:
        return f"{self.folder}/outputs/{claim.path}"

    def _is_revoked(self, claim: Claim) -> bool:
        return self._files.exists(f"{self._output(claim)}/{_REVOKED}")
