"""Structured Streaming jobs that apply the batch operators to incoming records.

Each job stores its tables and checkpoints under one directory. When restarted on that directory, it resumes
without losing or duplicating rows. Sales can arrive months late, so no job sets a watermark.
"""
