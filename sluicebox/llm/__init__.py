"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate rows are allowed.
Operators that add columns overwrite input columns of the same name and pass all others through. Operators
with their own output schema ignore columns they do not reference. An empty input produces an empty
result with the usual schema.
"""
