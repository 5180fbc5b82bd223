"""Structured Streaming: continuous ingest, live triangle tests and refreshed forecasts."""
