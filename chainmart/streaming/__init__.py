"""Structured Streaming jobs over landed replies and warehouse rows."""
