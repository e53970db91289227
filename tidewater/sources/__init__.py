"""Sources: topics (live or archived) and JSON-lines export files."""
