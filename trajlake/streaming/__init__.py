"""Structured Streaming versions of the span, part and shipping jobs."""
