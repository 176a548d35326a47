"""streamtally: word counts and offset bookkeeping over partitioned message logs, on Spark.

The library reads a message log (Kafka, a file stream or a Parquet table with the Kafka source's
columns), splits message bodies into words exactly as Java's ``String.split(" ")`` does, counts them
per micro-batch, interval, topic, partition or key, and keeps a queryable ledger of consumer positions
so that jobs resume where they stopped. It also routes, publishes and reconciles outgoing messages.

Modules:

- ``functions``: column expressions (UTF-8 repair, the space splitter, message ids, routing, time buckets).
- ``sources``: schemas and readers for the log, ledger, cell store, outgoing messages and subscriptions.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named batch jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: Structured Streaming jobs (foreachBatch and stateful).
- ``sinks``: table writers and merge helpers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
