"""Structured Streaming jobs whose results are independent of arrival order and batch size.

Duplicates and revisions can arrive weeks after their event time and must still be processed, so no watermark could
safely evict anything from a state store. These jobs keep their state in partitioned tables instead, and each
micro-batch reads and overwrites only the affected partitions. The writes are idempotent, which together with the
stream's checkpoint gives exactly-once semantics: a job restarted on the same output folder resumes where it stopped.
"""
