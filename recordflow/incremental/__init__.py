"""Idempotent incremental loads that keep stored tables up to date from deliveries."""
