"""Structured Streaming jobs.

A job takes streaming DataFrames and a checkpoint directory and returns a writer that has not been
started, so the caller chooses the trigger. Every sink is idempotent: a batch that is replayed
after a failure changes nothing.
"""
