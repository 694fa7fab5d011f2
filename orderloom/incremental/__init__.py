"""Incremental jobs that update stored tables without a full reload. Each job is atomic and idempotent."""
