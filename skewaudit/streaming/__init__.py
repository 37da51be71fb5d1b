"""Structured Streaming jobs that keep audit tables current as decisions arrive."""
