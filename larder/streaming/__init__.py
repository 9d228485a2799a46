"""Structured Streaming jobs for incoming records, measurements, corrections and search requests.

Each job owns one folder, which holds its tables and checkpoint. ``start`` accepts a streaming
DataFrame from any source and resumes from the last checkpoint. Late data is never dropped, and
writes are idempotent, so replaying a micro-batch after a failure produces the same tables.
"""
