"""Warehouse analytics: per-company, per-market, cross-company and sketch-based."""
