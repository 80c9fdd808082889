"""Structured Streaming jobs that incrementally update output tables from landing tables.

Each job processes all available data and returns its table, or keeps running if ``schedule`` is
continuous. Restarting with the same ``output`` resumes from the checkpoint. Late and duplicate rows
can arrive after any delay, so no job uses a watermark, which would drop some of them.
"""
