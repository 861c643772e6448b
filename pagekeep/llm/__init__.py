"""Prepare crawled text for language model training: scoring, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless documented
otherwise, an operator returns one row per input row (including duplicate rows and null ids), treats null text as empty,
returns an empty result for empty input, and passes other columns through. Output columns overwrite input columns of
the same name.
"""
