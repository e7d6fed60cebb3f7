"""Spark jobs that ingest, store, analyse and score social network posts."""

__version__ = "0.1.0"
