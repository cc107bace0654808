"""Structured Streaming jobs: rolling metrics, alerts and restartable ingest."""
