"""Structured Streaming jobs that incrementally update tables as files and updates arrive.

Updates can arrive days late and must not be dropped, so no job sets a watermark. Fixed-size state
per match is kept in Spark's state store. Histories could grow too large for a single state key,
so they are kept in day-partitioned tables, where each micro-batch rewrites only affected files.
"""
