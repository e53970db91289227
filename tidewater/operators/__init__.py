"""DataFrame operators: validation, records, batching, profiles, offsets, progress."""
