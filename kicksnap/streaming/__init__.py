"""Structured Streaming versions of the latest-scrape and staging jobs."""
