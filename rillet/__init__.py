"""rillet: batch and streaming pipelines for web logs, device telemetry, prices and keyed cell tables.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same transform runs on a batch read or a Structured Streaming source.
"""

__version__ = "0.1.0"
