"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output, and returns a configured `DataStreamWriter`. The
caller sets the trigger and starts the query. Checkpoints are stored with the output, so restarting a
job on the same output resumes where it stopped, with exactly-once semantics.
"""
