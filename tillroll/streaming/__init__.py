"""Structured Streaming jobs over staging load batches as they land."""
