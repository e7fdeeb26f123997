"""Structured Streaming versions of the incremental jobs.

Every job keeps its progress and state in a checkpoint folder and writes through
``foreachBatch``: the complete aggregate replacing a small result table, the changed
keys of an update-mode aggregate merged into the partitions they touch, or the batch's
rows written into a partition named by the batch id.  A micro-batch replayed after a
failure therefore rewrites exactly what it wrote before, so stops and restarts neither
lose nor double-count rows.
"""
