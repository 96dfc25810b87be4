"""Generic table operators: latest-version upserts, skew-aware ordering within keys, and connected components."""
