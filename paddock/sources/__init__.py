"""Readers for the raw feed and small file-system helpers."""
