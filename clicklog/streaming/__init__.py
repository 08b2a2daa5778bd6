"""Structured Streaming jobs: keyed upserts of impressions and event-time aggregates."""
