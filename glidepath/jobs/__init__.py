"""Job entry points. Each reads a directory of source tables, writes its outputs and returns its result."""
