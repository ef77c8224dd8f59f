"""Streaming jobs. Each stores its tables and checkpoint in one folder and resumes from there.

Every table tracks its committed batches, so a micro-batch that Spark replays after a restart is applied only once.
"""
