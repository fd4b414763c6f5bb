"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a stream and a warehouse, processes all available data and returns its output table.
With a trigger ``interval``, it runs until stopped instead. Restarting on the same warehouse resumes
from the checkpoint stored there. The micro-batch ID is used as the commit number, so writes are
idempotent: a batch replayed after a failure overwrites its own output.

Events can arrive up to a year late and must still be counted, so no job evicts state by watermark.
"""
