"""Operators that prepare text for training language models: quality rules,
language identification, deduplication, personal data, toxicity, tokenization
and packing.  Every operator takes and returns DataFrames keyed by ``doc_id``."""
