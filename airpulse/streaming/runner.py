"""Running streaming queries: one checkpoint per query, a trigger, a sink
called once per micro-batch, a clean stop and resumption.

Sinks are ``foreachBatch`` functions that write each micro-batch under its
batch id, so a batch replayed after a failure replaces its own output and
lands exactly once. State lives in the checkpoint; restarting a query on the
same checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFunction = Callable[[DataFrame, int], None]

DRAIN = "available_now"
TEN_SECONDS = "10 seconds"


def start(stream: DataFrame, on_batch: BatchFunction, checkpoint: str,
          output_mode: str = "update", trigger: str = DRAIN,
          query_name: str | None = None, state_partitions: int | None = None
          ) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and its own checkpoint.

    ``trigger`` is ``"available_now"`` (process what is there, then stop) or a
    processing-time interval such as ``"10 seconds"``. ``state_partitions``
    fixes the number of state partitions of a new query (it is recorded in
    the checkpoint and kept on restart); size it to the state, not the input."""
    if state_partitions:
        conf = stream.sparkSession.conf
        previous = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            return start(stream, on_batch, checkpoint, output_mode, trigger, query_name)
        finally:
            conf.set("spark.sql.shuffle.partitions", previous)
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == DRAIN:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def stop_cleanly(query: StreamingQuery, poll_seconds: float = 0.2,
                 timeout: float = 120.0) -> None:
    """Stop between micro-batches: wait until no trigger is running, then stop.
    The checkpoint then holds every committed batch and nothing half-done. A
    batch that outlasts ``timeout`` goes on, and TimeoutError is raised."""
    deadline = time.monotonic() + timeout
    while query.isActive and query.status.get("isTriggerActive"):
        if time.monotonic() > deadline:
            raise TimeoutError(f"a micro-batch is still running after {timeout} s")
        time.sleep(poll_seconds)
    query.stop()
