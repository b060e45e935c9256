"""Structured Streaming jobs that update tables incrementally as files arrive in a directory.

Each job returns its running ``StreamingQuery``. Checkpoints are stored alongside the tables, and every
write is tagged with its batch ID, so a restarted stream neither loses nor duplicates rows.
"""
