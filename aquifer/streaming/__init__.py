"""Structured Streaming jobs for incoming CSV files and the observation feed."""
