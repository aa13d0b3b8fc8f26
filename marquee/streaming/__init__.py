"""Structured Streaming jobs over the movie, rating and event topics.

Every job checkpoints its read position and writes each micro-batch with
`foreachBatch` into outputs keyed by the batch id with overwrite, so a
batch replayed after a failure replaces its own output: a restart neither
loses nor doubles rows.  No job keeps state across batches; late events
are never dropped, and readers merge the per-batch partial results.
"""
