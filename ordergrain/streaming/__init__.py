"""Structured Streaming jobs over the bronze orders stream."""
