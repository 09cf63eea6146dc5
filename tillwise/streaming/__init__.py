"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, so late-arriving purchase lines are never dropped.
"""
