"""Streaming jobs that incrementally update tables from incoming feeds.

Each job takes a checkpoint and a trigger ``interval``, and restarts without losing or duplicating
input. With ``interval=None`` it processes all available data and stops.

Small state is kept in Spark's state store. State that grows with history, because lateness is
unbounded, is kept in tables, where each micro-batch rewrites only the affected partitions.
"""
