"""Structured Streaming forms of the billing jobs."""
