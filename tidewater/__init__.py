"""tidewater: Spark-native ingestion and audit jobs for JSON event streams.

Messages arrive in the standard topic row layout (key, value, topic, partition,
offset, timestamp, timestampType), either from a live broker or from an
archive of those rows.  The library validates, decodes, parses, batches and
lands them, and audits the landing with plain DataFrame jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
