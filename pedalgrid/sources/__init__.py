"""Readers and writers for input tables, files, topics and stored results."""
