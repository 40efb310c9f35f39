"""Readers and writers: input tables, output tables, CSV files, topics, stores and models."""
