"""Incremental processing of arriving post files with Structured Streaming."""
