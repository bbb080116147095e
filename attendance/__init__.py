"""Appointment attendance analytics on Spark.

Turns raw clinic scheduling extracts into typed, quality-flagged layers and
appointment, patient and clinic marts; profiles the data; explains no-shows by
lead time, reminders, location and patient risk; and keeps the marts current
from a change feed, in batch or with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
