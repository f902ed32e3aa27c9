"""Readers for landed tables and raw files."""
