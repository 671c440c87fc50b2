"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows arrive out of order and can be arbitrarily late, so no job sets a watermark. Every job can be
stopped at any point and resumed from its directory without losing or duplicating rows.
"""
