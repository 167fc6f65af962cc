"""Readers: stored tables, upload files, request bodies, grid rows and feed lines."""
