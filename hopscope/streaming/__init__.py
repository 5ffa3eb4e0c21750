"""Structured Streaming jobs.

These take the same paths as the batch jobs. By default, a job processes all available files and
returns; with ``every``, it keeps running and polls for new files at that trigger interval.
``max_files`` limits the size of a micro-batch. A job restarted on the same store resumes from its
checkpoint.
"""
