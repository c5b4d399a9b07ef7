"""Health-telemetry feeds on Spark DataFrames.

Wearables upload gzip files of JSON readings and an announcer publishes one
message per fresh file.  This package turns the bucket listing into
announcements, decodes messages and data lines strictly (quarantining what
it rejects), computes per-account step totals and moving glucose means over
event-time windows, enriches each window through a pluggable text client and
publishes the results as JSON messages or Parquet.  Every operator is a
``DataFrame -> DataFrame`` function that works on batch and streaming
DataFrames alike.
"""

__all__ = ["config"]
