"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in feedrank imports this package.
"""
