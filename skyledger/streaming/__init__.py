"""Structured Streaming loads and running reports."""
