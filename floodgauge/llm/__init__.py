"""LLM training data preparation: extract, filter, deduplicate, mix, encode and store.

This subpackage uses general helpers from the rest of the library. The dependency is one-way: the
rest of the library never imports it.
"""
