"""Sinks: Parquet, CSV, text, objects, catalog tables, Arrow IPC and topics."""
