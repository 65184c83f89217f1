"""Structured Streaming forms of the loading jobs.

Each stream reads landing files with a declared schema, keeps its progress
in a checkpoint folder (a restart resumes where it stopped), and applies
every micro-batch with ``foreachBatch`` in an idempotent way: a batch is
written under its own batch id, so a batch replayed after a failure
replaces its own output instead of adding to it.  ``trigger(availableNow)``
processes what is available, then stops.
"""
