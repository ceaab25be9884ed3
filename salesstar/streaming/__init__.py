"""Structured Streaming jobs over the raw order feed.

Every job reads the feed with ``spark.readStream``, keeps its progress in a
checkpoint folder (a restart resumes without loss or double counting) and
writes sinks whose contents depend only on the lines seen, not on how the
stream was cut into micro-batches.
"""
