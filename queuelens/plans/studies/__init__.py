"""Analyses of the measurement history, as single-table jobs and multi-table studies."""
