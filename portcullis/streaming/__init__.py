"""Structured Streaming jobs.

Exports can arrive months late and out of order, so no job uses a watermark: late rows update the
results. Every job resumes from its checkpoint and is idempotent when a micro-batch is replayed.
"""
