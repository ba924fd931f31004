"""LLM training data preparation from crawled pages and documents.

Nothing else in the library imports this subpackage. It requires the ``llm`` extra.
"""
