"""LLM training data preparation: filtering, deduplication, mixing, formatting and packing."""
