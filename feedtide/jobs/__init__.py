"""Job entry points. Each reads a source, runs one task and writes its output tables."""
