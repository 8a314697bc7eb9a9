"""Structured Streaming jobs for continuous file ingestion and live views of readings."""
