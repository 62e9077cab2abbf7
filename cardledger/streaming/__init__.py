"""Structured Streaming versions of the feed merges and of daily spending."""
