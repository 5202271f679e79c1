"""Structured Streaming jobs with exactly-once processing across stops and restarts.

Each job returns a configured ``DataStreamWriter``, so that the caller chooses the trigger. A job's
checkpoint is stored next to its target table, because the two are only valid together.
"""
