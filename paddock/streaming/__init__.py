"""Structured Streaming jobs over landed result and lap-time files."""
