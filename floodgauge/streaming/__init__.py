"""Structured Streaming jobs over live feeds. Each resumes from its own output folder."""
