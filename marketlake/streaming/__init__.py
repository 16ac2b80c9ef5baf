"""Structured Streaming operators over live feed frames."""
