"""Structured Streaming jobs that keep slot counts and key figures current as exports arrive."""
