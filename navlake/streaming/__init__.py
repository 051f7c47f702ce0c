"""Structured Streaming jobs: incremental ingestion and ledger status events."""
