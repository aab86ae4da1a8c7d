"""Readers, writers and storage utilities. A location is any Hadoop-compatible URI."""
