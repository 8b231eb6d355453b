"""Whole jobs: each function takes a session and the folder holding the named
tables, wires sources, operators and sinks, and returns a result DataFrame."""
