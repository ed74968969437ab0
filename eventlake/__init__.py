"""eventlake: land music-streaming event topics in a Parquet lake and report on it.

The package reads broker records (Kafka, or Parquet files with the same columns),
decodes each JSON payload against its feed's fixed schema, derives event-time
columns and appends rows to "bronze" tables partitioned by date and hour. Reports,
data-quality checks and lake maintenance jobs run over those tables.

Layout:
    feeds       feed definitions and their fixed schemas
    functions   column expressions (payload decoding, UTC time parts)
    sources     topic readers (Kafka, file-backed), storage listings
    operators   DataFrame -> DataFrame building blocks
    streaming   streaming sinks, monitors and multi-feed ingestion
    plans       reports over bronze tables
    jobs        runnable jobs taking (spark, folder of input tables)
"""

from eventlake.feeds import FEEDS, Feed

__all__ = ["FEEDS", "Feed"]
