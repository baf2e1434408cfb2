"""Queue and topic destinations, and the names of the folders that store their messages."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

QUEUE = "queue"
TOPIC = "topic"
WILDCARD = ">"
DEFAULT_TOPIC = "sample_topic"
NO_TARGET_PREDICATE = "coalesce(to_topic, '') = '' AND coalesce(to_queue, '') = ''"

_UNSAFE_FOLDER_CHARS = "[^A-Za-z0-9._-]"
_MAX_PREFIX_CHARS = 64
_DIGEST_CHARS = 16


@dataclass(frozen=True)
class Destination:
    """A queue or a topic. When reading, `>` matches every name of that kind and `a.>` matches the prefix `a.`."""

    kind: str
    name: str

    def __post_init__(self) -> None:
        if self.kind not in (QUEUE, TOPIC):
            raise ValueError(
                f"A destination is exactly 'queue' or 'topic', not {self.kind!r}"
            )
        if not self.name:
            raise ValueError(f"A {self.kind} name is required")

    @property
    def uri(self) -> str:
        """The destination URI, as stored in a message's `queue` column."""
        return f"{self.kind}://{self.name}"

    @property
    def is_wildcard(self) -> bool:
        return self.name == WILDCARD or self.name.endswith(f".{WILDCARD}")

    @property
    def folder_pattern(self) -> str:
        """A glob pattern matching every folder that may contain this destination's messages."""
        if self.is_wildcard:
            return f"{_sanitize_name(self.uri.removesuffix(WILDCARD))}*"
        return folder_name(self.uri)

    def matches(self) -> Column:
        """Return a predicate for rows whose `queue` column matches this destination."""
        if self.is_wildcard:
            return F.col("queue").startswith(self.uri.removesuffix(WILDCARD))
        return F.col("queue") == self.uri


def queue(name: str) -> Destination:
    """Create a point-to-point destination with the given name."""
    return Destination(QUEUE, name)


def topic(name: str) -> Destination:
    """Create a publish-subscribe destination with the given name."""
    return Destination(TOPIC, name)


ALL_QUEUES = queue(WILDCARD)
ALL_TOPICS = topic(WILDCARD)


def target_uri() -> Column:
    """Resolve each row's target URI from the first non-empty value of `to_topic`, `to_queue` and the default topic."""
    return F.coalesce(
        F.concat(F.lit(f"{TOPIC}://"), F.nullif(F.col("to_topic"), F.lit(""))),
        F.concat(F.lit(f"{QUEUE}://"), F.nullif(F.col("to_queue"), F.lit(""))),
        F.lit(topic(DEFAULT_TOPIC).uri),
    )


def folder_name(name: str) -> str:
    """Return a short ASCII folder name for any string.

    The hash suffix prevents collisions, on any file system, between names that differ only in case,
    accents or punctuation. The original name is always stored in the rows as well.
    """
    return f"{_sanitize_name(name)}-{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_CHARS]}"


def folder_name_column(column: str = "queue") -> Column:
    """Return the column expression equivalent of `folder_name`."""
    sanitized = (
        f"regexp_replace(replace({column}, '://', '.'), '{_UNSAFE_FOLDER_CHARS}', '_')"
    )
    return F.expr(
        f"concat(left({sanitized}, {_MAX_PREFIX_CHARS}), '-', left(sha2({column}, 256), {_DIGEST_CHARS}))"
    )


def _sanitize_name(name: str) -> str:
    return re.sub(_UNSAFE_FOLDER_CHARS, "_", name.replace("://", "."))[
        :_MAX_PREFIX_CHARS
    ]
