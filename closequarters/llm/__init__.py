"""Prepare text corpora for training language models: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents and read only its ``doc_id`` and ``text``, so other columns may
have any name. Null text is treated as an empty string, text is never truncated, and empty input
produces an empty result. Each operator documents how it handles null and duplicate ids.
"""
