"""Structured Streaming jobs whose maintained results equal the batch jobs.

``incremental`` holds the exactly-once update log, its reader and
compaction; ``jobs`` binds the batch operators to streams of line files.
"""
