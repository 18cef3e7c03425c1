"""Streaming ingestion from the landing zone and the point-of-sale feed.

Each stream writes to its own warehouse and stores its checkpoint there. Rerunning a job with
the same target resumes the stream, and each micro-batch is applied exactly once.
"""
