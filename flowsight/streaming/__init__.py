"""Structured Streaming versions of flow assembly and destination profiles."""
