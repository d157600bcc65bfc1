"""Structured Streaming versions of the metrics, kept current as events arrive."""
