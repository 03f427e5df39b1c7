"""Reusable plan fragments built from DataFrame operations."""
