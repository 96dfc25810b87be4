"""Batch jobs: extract, transform, load, the daily pipeline that chains them, and backfills."""
