"""Structured Streaming jobs that keep the panel's tables current as feeds arrive."""
