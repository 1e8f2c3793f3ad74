"""Incremental ingest of arriving crawl shard files."""
