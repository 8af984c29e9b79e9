"""Structured Streaming jobs: incremental cleaning, running new-row counts and page
ingestion that applies the pagination rule as pages arrive."""
