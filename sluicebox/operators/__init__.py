"""Reusable DataFrame transformations that are not tied to a specific workload."""
