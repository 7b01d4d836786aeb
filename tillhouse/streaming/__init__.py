"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a warehouse, and returns the running query. No job uses a watermark, so
late records are never dropped and results do not depend on micro-batch boundaries or ordering. Any job can be
stopped at any point and restarted against the same warehouse without losing or duplicating rows.
"""
