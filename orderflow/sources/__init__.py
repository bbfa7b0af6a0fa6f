"""Readers for the input tables, CSV extracts, the event stream and file drops."""
