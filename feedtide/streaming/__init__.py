"""Structured Streaming consumers of the post topic, and views over their output tables."""
