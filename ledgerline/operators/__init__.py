"""DataFrame-to-DataFrame building blocks of the ingestion pipeline."""
