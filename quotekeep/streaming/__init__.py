"""Structured Streaming jobs for incoming API responses and quotes.

Quotes are accepted however late they arrive, so there are no watermarks. Per-quote state is kept in
date-partitioned tables, of which each micro-batch reads only its own dates, rather than in a state store
that would grow without bound. Every write is idempotent, so replaying a micro-batch is safe.
"""
