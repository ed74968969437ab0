"""Structured Streaming sinks, monitors and multi-feed ingestion."""
