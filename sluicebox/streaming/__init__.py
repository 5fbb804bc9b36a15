"""Structured Streaming jobs over the landed tables.

Each job consists of a *sink*, called with every micro-batch and its batch ID, and a reader for the
sink's output. Spark may replay a batch after a restart; writes are keyed by batch ID, so the sinks
are idempotent. All state is stored in tables on shared storage, and late rows are never dropped by
a watermark.

By default, a job processes all available data and returns. Pass a trigger interval as ``every`` to
keep it running.
"""
