"""Ingestion and export jobs: feeds, configuration, backups, spreadsheets and exports."""
