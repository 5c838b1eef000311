"""Structured Streaming jobs for the live rating feed, incoming rating lines and recommendation requests."""
