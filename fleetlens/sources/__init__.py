"""Readers for the position archive, the stop registry and feed downloads."""
