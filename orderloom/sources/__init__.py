"""Readers for raw feeds and landed files, and writers for results."""
