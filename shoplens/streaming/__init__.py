"""Structured Streaming jobs: event mix, daily sales, file ingest and warehouse upkeep.

Every job keeps its progress in a checkpoint folder and writes with ``foreachBatch`` in a
way that a replayed micro-batch overwrites its own output, so a restart neither loses nor
repeats rows. Streams use ``availableNow`` triggers by default: process what has landed,
then stop; a scheduler (or a processing-time trigger) keeps them current.
"""
