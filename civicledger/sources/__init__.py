"""Readers of landed files and writers of stored tables."""
