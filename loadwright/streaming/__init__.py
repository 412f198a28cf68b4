"""Structured Streaming versions of the monitoring reports.

Each job reads files as they land in a folder, keeps its state in a
checkpoint under the shared folder, and publishes its result as a new table
version after every micro-batch. A restart resumes from the checkpoint
without losing or double-counting rows; a replayed batch republishes nothing.
"""
