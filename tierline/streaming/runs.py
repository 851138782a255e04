"""Running streaming queries in triggered or continuous mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.plans.tables import Lake, TableSpec

TRIGGERED = "triggered"
CONTINUOUS = "continuous"


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = TRIGGERED,
    interval: str = "2 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` feeding each micro-batch to ``handler(batch_df, batch_id)``.

    ``triggered`` processes what has landed and stops (``availableNow``);
    ``continuous`` keeps polling every ``interval``.  Progress (which inputs
    each batch covered) is kept in ``checkpoint``, so a restarted query
    replays an unfinished batch with the same id and inputs.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if mode == TRIGGERED:
        writer = writer.trigger(availableNow=True)
    elif mode == CONTINUOUS:
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError(f"mode must be {TRIGGERED!r} or {CONTINUOUS!r}")
    return writer.start()


def start_following(
    lake: Lake,
    source: TableSpec,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = TRIGGERED,
    interval: str = "2 seconds",
) -> StreamingQuery:
    """Feed the rows of every append to ``source`` to ``handler(rows, batch_id)`` once.

    The stream reads the table's history, which names the appends; their rows are
    then read from the table.  So its files may be merged or corrected at any time.
    """

    def hand_over(commits: DataFrame, batch_id: int) -> None:
        versions = [int(r["path"].rsplit("/", 1)[-1].split(".")[0]) for r in commits.collect()]  # one for each run of the source
        rows = lake.appended(source, versions)
        if rows is not None:
            handler(rows, batch_id)

    return start_foreach_batch(lake.stream_history(source.name), hand_over, checkpoint, mode, interval)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a triggered query to finish; re-raise the error that stopped it."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
