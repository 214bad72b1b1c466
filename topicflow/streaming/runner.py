"""Start a checkpointed micro-batch query and run it for a bounded time or to the end."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"
DEFAULT_TRIGGER = "2 seconds"


def run_id_for(checkpoint: str) -> str:
    """A stable name for the query that owns `checkpoint`."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def start_stream(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: str = AVAILABLE_NOW, output_mode: str = "append",
                 name: str | None = None) -> StreamingQuery:
    """Start a query that runs `batch_fn` on every micro-batch, with progress in `checkpoint`.

    `trigger` is `available_now` (drain what is there, then stop) or a
    processing-time interval such as `2 seconds`.  A restart with the same
    checkpoint resumes after the last committed micro-batch.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def await_streams(queries: list[StreamingQuery], run_for: float | None = None) -> None:
    """Wait until every query ends, or stop them all after `run_for` seconds of wall-clock time."""
    deadline = None if run_for is None else time.monotonic() + run_for
    try:
        for query in queries:
            if deadline is None:
                query.awaitTermination()
                continue
            remaining = deadline - time.monotonic()
            if remaining > 0:
                query.awaitTermination(remaining)
    finally:
        for query in queries:
            _stop_between_batches(query)
    for query in queries:
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query once its running micro-batch (if any) has finished, however long that takes."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(0.1)
    if query.isActive:
        query.stop()


def run_stream(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: str = AVAILABLE_NOW, run_for: float | None = None,
               output_mode: str = "append", name: str | None = None, until_drained: bool = False) -> None:
    """Run one query until it ends, for `run_for` seconds, or until it has read all there is; raise if it failed."""
    query = start_stream(stream, batch_fn, checkpoint, trigger, output_mode, name)
    if until_drained:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        await_streams([query], run_for)


def persisted(batch: DataFrame):
    """Context manager that caches a micro-batch used by several writes."""
    class _Cache:
        def __enter__(self_inner):
            batch.persist()
            return batch

        def __exit__(self_inner, *exc):
            batch.unpersist()
            return False

    return _Cache()
