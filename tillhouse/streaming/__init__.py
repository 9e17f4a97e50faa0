"""Structured Streaming jobs. Each stores its tables and its checkpoint under one folder."""
