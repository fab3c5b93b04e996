"""Readers and writers: text, JSON, ORC, Parquet, message logs and Kafka."""
