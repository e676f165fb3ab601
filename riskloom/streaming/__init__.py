"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame from any source and an output folder, and returns its running
query. Progress is checkpointed in that folder, so a restart neither loses nor duplicates data.
By default a job processes the available data and stops; pass an ``interval`` to keep it running.
No watermarks are used, because late-arriving rows must always count towards a credit history.
"""
