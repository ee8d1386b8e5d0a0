"""Table scans, declared schemas and file ingestion."""
