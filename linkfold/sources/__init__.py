"""Readers, writers and generators of edges, labels and metrics."""
