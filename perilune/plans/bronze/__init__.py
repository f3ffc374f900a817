"""Bronze layer: request planning, response validation, ingestion and table maintenance."""
