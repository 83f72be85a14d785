"""Structured Streaming jobs: files and rows arriving over time, processed exactly once.

Every job keeps its progress in a checkpoint folder, so a stopped and
restarted query resumes where it left off; sinks are either Spark's file sink
(exactly-once through its own log) or batch-id keyed tables whose readers
ignore replayed or unfinished attempts.
"""
