"""Structured Streaming versions of the jobs, for tables that grow as files land.

Every stream keeps a checkpoint, so a stopped query started again with the same
checkpoint resumes where it stopped, without losing or doubling rows.
"""
