"""Continuous (Structured Streaming) versions of the ingestion and photo jobs."""
