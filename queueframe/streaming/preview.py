"""Log previews of micro-batches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.row_text import to_message_bodies

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
PREVIEW_CHARS = 200


def log_batch(df: DataFrame, batch_id: int) -> None:
    """Log the batch ID and the truncated text of the first rows, one per line."""
    if log.isEnabledFor(logging.INFO):
        log_bodies(to_message_bodies(df), batch_id)


def log_bodies(bodies: DataFrame, batch_id: int) -> None:
    """Log a preview like `log_batch`, for rows already serialized to the `content` column."""
    if log.isEnabledFor(logging.INFO):
        preview_rows = bodies.select(F.substring("content", 1, PREVIEW_CHARS)).take(
            PREVIEW_ROWS
        )
        log.info(
            "Batch %d%s",
            batch_id,
            "".join(f"\n  {text!r}" for (text,) in preview_rows) or " is empty",
        )
