"""Structured Streaming jobs: live first-year revenue per client and de-duplicated import-line ingestion."""
