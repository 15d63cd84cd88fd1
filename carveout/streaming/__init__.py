"""Streaming jobs that keep tenant databases up to date between the snapshot and the cutover.

Each stream applies the batch operators to every micro-batch and commits the result together with
the batch ID, so a batch replayed after a failure is detected and skipped. Running aggregates are
stored in the published tables rather than in a state store. As a result, no watermark is needed,
late rows are never dropped, and executors hold no unbounded state.
"""
