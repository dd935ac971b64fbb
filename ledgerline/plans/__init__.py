"""Batch jobs over a dataset folder: replication, feed reports, history, analytics and scoring."""
