"""Structured Streaming jobs: topic ingest with keyed upserts, ingest
metrics, and per-user activity and profile kept current as behavior arrives."""
