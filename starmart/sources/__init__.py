"""Readers and writers: source tables, CSV lines, bronze, silver and gold."""
