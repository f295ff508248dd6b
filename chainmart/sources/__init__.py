"""Readers of landed explorer replies and raw exports; warehouse writers."""
