"""Batch jobs. Each takes its paths as arguments, writes its outputs and raises on failure."""
