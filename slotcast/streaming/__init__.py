"""Structured Streaming jobs. Each resumes from its folder without losing or duplicating rows."""
