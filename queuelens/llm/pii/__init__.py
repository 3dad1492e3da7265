"""PII detection and redaction with rules and boosted trees, using only Spark expressions."""
