"""Test suite for the aquifer library."""
