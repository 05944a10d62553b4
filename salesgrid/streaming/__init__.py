"""Structured Streaming jobs: running totals and flags kept current as
source files arrive, with checkpoints for exactly-once restarts."""
