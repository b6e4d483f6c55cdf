"""Structured Streaming jobs: file landings, alerts and running aggregates."""
