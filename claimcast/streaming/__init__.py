"""Structured Streaming jobs for the claim and settlement feeds."""
