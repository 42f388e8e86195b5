"""Structured Streaming jobs.

Messages can arrive months late and must not be dropped, so no job uses a watermark. Bounded state,
such as one row per room, is kept in Spark's state store. State that grows with history is kept in
time-partitioned tables, where each micro-batch reads and rewrites only the affected partitions.
The partition period, ``period_days``, is fixed when a table is created.
"""
