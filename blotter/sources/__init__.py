"""Readers and writers: input tables, CSV extracts, exports and scratch space."""
