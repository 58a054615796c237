"""Structured Streaming jobs for incremental ingestion of export files and raw records."""
