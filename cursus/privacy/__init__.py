"""Retention rules, erasure and lookups for data subject requests."""
