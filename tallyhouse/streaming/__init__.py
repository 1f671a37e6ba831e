"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame from any replayable source and returns a ``DataStreamWriter``
to run with ``feeds.start`` or ``feeds.catch_up``. Spark can replay the last micro-batch after a
restart; every sink here is idempotent, so no row is lost or duplicated. Several sinks detect a
replay by its batch ID, so always reset a job's tables and its checkpoint together.
"""
