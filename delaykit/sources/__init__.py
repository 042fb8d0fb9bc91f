"""Readers and writers: Parquet tables, reference lists, CSV deliveries and crawled pages."""
