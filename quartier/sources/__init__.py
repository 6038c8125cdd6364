"""Table readers, CSV delivery scanning and ingest."""
