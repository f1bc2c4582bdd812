"""Runnable jobs. Each takes a Spark session and the folder holding the
source tables, composes the operators and returns a DataFrame."""
