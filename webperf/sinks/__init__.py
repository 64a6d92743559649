"""Destination tables: creation, observed appends and partition replacement."""
