"""Structured Streaming jobs that incrementally update a store's tables.

Each ``start_...`` function takes streaming DataFrames and a store, and returns the running query. Checkpoints are
kept in the store, so a restarted query resumes where it stopped. Without ``every``, a query processes the available
data and terminates; with a trigger interval such as ``"1 minute"`` it keeps running.

The site can correct or backdate its data at any time, so the jobs use no watermarks and never drop late data.
"""
