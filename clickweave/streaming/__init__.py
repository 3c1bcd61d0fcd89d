"""Structured Streaming jobs over the arrival stream of behaviour events."""
