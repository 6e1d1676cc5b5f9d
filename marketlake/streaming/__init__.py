"""Structured Streaming jobs: price ingest, latest bars, feed health and volume alerts, restartable from checkpoints."""
