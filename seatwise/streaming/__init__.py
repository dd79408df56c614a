"""Structured Streaming jobs: continuous Silver cleaning and the running
aggregates, alerts and upserts fed by it."""
