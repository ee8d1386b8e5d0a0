"""Structured Streaming jobs over the core-banking posting feed."""
