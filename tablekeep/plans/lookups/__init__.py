"""Common read-only queries, grouped by subject."""
