"""Structured Streaming: runners with exactly-once output, stateful operators, user hooks."""
