"""Readers and writers for source tables, stored results, feed payloads, CSV, JSON and JDBC."""
