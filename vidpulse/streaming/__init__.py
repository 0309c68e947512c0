"""Incremental (Structured Streaming) versions of the collector and per-video views."""
