"""Row-level helpers that take and return SQL expression strings."""
