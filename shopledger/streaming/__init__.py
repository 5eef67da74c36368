"""Structured Streaming jobs: continuous order ingest, merge and overview."""
