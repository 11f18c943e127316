"""Streaming versions of the batch analyses, updated as files arrive.

Each job starts a streaming query and returns it. Progress is checkpointed in the output directory, so restarting
with the same directory resumes without losing or duplicating data. Late-arriving rows are never dropped.
"""
