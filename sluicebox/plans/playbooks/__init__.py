"""Incident response recommendations: playbook retrieval, prompt construction and LLM answer generation."""
