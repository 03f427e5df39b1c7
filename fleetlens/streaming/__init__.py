"""Structured Streaming jobs over landing archive files and downloads."""
