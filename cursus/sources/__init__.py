"""Data sources and sinks: landing files, stored tables, databases and scratch space."""
