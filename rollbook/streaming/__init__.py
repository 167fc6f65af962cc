"""Structured Streaming jobs for the feed, the upload folder and the request log."""
