"""Structured Streaming jobs for the sensor and field alert flows."""
