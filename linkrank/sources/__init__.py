"""Readers and writers: crawl tables and shards, rank-state and ranking text."""
