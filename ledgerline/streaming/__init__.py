"""Restartable Structured Streaming jobs for landing and staging."""
