"""Structured Streaming versions of the jobs, reading from Parquet file sources.

Late rows must never be dropped, so there are no watermarks. Unbounded state is stored in
day-partitioned tables rather than in executor state, and each micro-batch reads only the snapshots
it affects. Batches are idempotent, which together with checkpointing gives exactly-once results
across restarts.
"""
