"""Structured Streaming jobs: continuous history upserts and review landing."""
