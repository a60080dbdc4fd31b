"""Readers and writers at the edges of the pipeline."""

from mercantil.sources.tables import read_source, read_sources

__all__ = ["read_source", "read_sources"]
