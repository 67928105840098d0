"""Readers and writers: the delivered tables, raw JSON Lines trip files, the
per-batch count and coverage logs, and stored mean profiles."""
