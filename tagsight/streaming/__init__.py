"""Structured Streaming jobs over arriving tag files, photo files and classifier output."""
