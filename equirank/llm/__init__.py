"""Corpus preprocessing for LLM training. The rest of the library does not depend on this package.

Each operator is a module of DataFrame functions, and `jobs` applies them to stored tables.
"""
