"""Structured Streaming jobs. Each stores its output and checkpoint in one directory and resumes from there."""
