"""airpulse: airline on-time analytics on Spark, in batch and as streams.

- ``airpulse.plans``: the named jobs, each a function of (spark, data folder, ...)
  returning a DataFrame, with the SQL that states its answer beside it.
- ``airpulse.operators``: DataFrame-to-DataFrame building blocks (delay and traffic
  aggregates, top-k, global positions, itineraries, popularity, catalogue edits).
- ``airpulse.sources`` and ``airpulse.sinks``: archives, CSV, JSON and message
  decoding in; keyed result tables, text extracts and batched store writes out.
- ``airpulse.streaming``: the same answers kept current over the message stream.
- ``airpulse.session``: session settings and the shared working folders.
"""
