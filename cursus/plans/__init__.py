"""Jobs that modify stored tables: loads, retention, refreshes, replays and copies."""
