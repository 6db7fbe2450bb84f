"""Structured Streaming jobs that keep decisions and monthly rates current."""
