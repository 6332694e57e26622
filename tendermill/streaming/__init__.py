"""Structured Streaming jobs over the change feed and incoming export files."""
