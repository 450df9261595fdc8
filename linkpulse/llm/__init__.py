"""Operators that prepare text and embeddings as training data for language models.

Every operator takes and returns DataFrames or columns and can be used by
itself; :mod:`linkpulse.llm.queries` applies them to whole tables.
"""
