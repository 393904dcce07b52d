"""Readers and writers: Parquet table folders, topic logs (file or Kafka)."""
