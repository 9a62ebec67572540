"""Structured Streaming jobs that keep per-patient results current."""
