"""Readers and writers: raw input tables, landing files and stored tables."""

from marketframe.sources.inputs import read_input

__all__ = ["read_input"]
