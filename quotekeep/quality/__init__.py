"""Data quality checks for API payloads, raw files, fetch runs, stored quotes and company names."""
