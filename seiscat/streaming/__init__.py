"""Structured Streaming jobs: continuous ingest of landed snapshots and pages."""
