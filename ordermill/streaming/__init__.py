"""Structured Streaming jobs that keep stored tables up to date between snapshots.

Each function starts and returns a query. Without an ``interval`` the query processes the available data and stops;
with one, such as ``"1 minute"``, it keeps running. Restarting with the same target resumes from its checkpoint.

No job uses a watermark: the feed has unbounded lateness, and late messages must never be dropped.
Deduplication state therefore holds every ``feed_id`` seen, and nothing else.
"""
