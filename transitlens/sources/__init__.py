"""Schemas, table readers, CSV import/export and raw line ingest."""
