"""Structured Streaming jobs: files of new lines land in a folder over time."""
