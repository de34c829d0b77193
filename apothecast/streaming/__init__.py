"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late data is never dropped. Batch sizes, arrival order and restarts do not affect the
final table.
"""
