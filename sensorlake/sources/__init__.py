"""Readers and writers for the message log, the point store, training CSV and document tables."""
