"""Test utilities: table I/O, row assertions, edge-case data and pure-Python reference implementations of the jobs."""
