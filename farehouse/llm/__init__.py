"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and packing.

Unless documented otherwise, operators in this package treat null text as empty, process each text
without truncation, produce a result for every duplicate row, and return empty output for empty
input. Operators that add columns overwrite input columns of the same name and pass all others
through.
"""
