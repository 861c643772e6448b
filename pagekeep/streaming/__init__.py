"""Structured Streaming jobs that keep harvests, archives and monitors up to date."""
