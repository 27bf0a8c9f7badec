"""Structured Streaming versions of the ingestion, enrichment, hourly totals and sessions.

Sources are folders that new files keep landing in. Every query keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off. Sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writes keyed by the micro-batch id, which a replayed
batch overwrites instead of duplicating.
"""
