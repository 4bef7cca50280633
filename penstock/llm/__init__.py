"""Corpus preparation for LLM training: language identification, scoring, filtering, deduplication, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that report on documents
return ``doc_id`` and their own output columns, ignoring all others. Operators that filter or transform documents
preserve the input columns, regardless of their names.
"""
