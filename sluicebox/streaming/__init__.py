"""Utilities for running Structured Streaming queries that can be stopped and resumed at any time."""
