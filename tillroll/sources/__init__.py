"""Readers, writers and generators of the sales tables."""
