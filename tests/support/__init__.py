"""Shared test utilities: small tables, comparison helpers, and naive reference implementations of the jobs."""
