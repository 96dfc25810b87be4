"""A Spark data warehouse for daily stock quotes: ingestion, upserts, audits, analytics and models."""

__version__ = "0.1.0"
