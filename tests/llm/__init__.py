"""Tests for aquifer.llm."""
