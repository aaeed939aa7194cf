"""Operators that turn a raw text corpus into LLM training data. The rest of the package does not import them."""
