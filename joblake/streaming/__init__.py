"""Structured Streaming jobs.

Loads can arrive months late and must not be dropped, so a watermark could never evict state. Jobs that update
earlier results therefore store state in tables partitioned by month instead of executor memory, and each batch
rewrites only the affected months. Results are independent of batch boundaries, row order and duplicates.
"""
