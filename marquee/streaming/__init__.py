"""Structured Streaming versions of the daily jobs.

Progress lives in Spark checkpoints and results in versioned tables, so a job
stopped at any point resumes from its first unapplied input without applying
anything twice.
"""
