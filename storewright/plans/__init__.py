"""Dataflows: silver, gold, ingestion, refresh and reporting jobs."""
