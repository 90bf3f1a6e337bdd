"""Streaming and incremental maintenance of the grid and daily tables.

Micro-batches are reduced to mergeable partial aggregates and written to
tables keyed by batch id, so a replayed batch after a restart overwrites
its own output instead of adding to it, and a reading that arrives days
late only adds a partial for its own slot and day.  No watermark is used:
nothing is dropped for lateness.
"""
