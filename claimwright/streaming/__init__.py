"""Structured Streaming views that are updated incrementally as claim lines arrive."""
