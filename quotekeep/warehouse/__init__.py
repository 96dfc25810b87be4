"""The quote warehouse: table layout, merges, aggregates, history and maintenance."""
