"""WARC web archives (ISO 28500): write pages, read records and assemble them into captures."""
