"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a :class:`~stumpline.streaming.runner.StreamRunner`, and
returns the started query. Feed records can arrive months late, so results are independent of
arrival order, micro-batch boundaries and restarts.
"""
