"""Structured Streaming jobs: replication into a replica, running totals and window counts."""
