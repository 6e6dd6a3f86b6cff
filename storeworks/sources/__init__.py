"""Table specifications, declared-schema scans and table writers."""
