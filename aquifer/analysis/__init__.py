"""Aggregate statistics on stations, seasons and weather."""
