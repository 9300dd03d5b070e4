"""Structured Streaming jobs that incrementally update tables as export files arrive.

Rows can arrive arbitrarily late and must not be dropped, so no job sets a watermark.
"""
