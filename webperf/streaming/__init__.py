"""Structured Streaming jobs that keep the audit and occurrence tables current."""
