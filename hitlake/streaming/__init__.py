"""Structured Streaming twins of the ingest and live reports."""
