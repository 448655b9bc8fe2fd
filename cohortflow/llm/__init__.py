"""Preparing text for language-model training: cleaning, de-duplication, tokens, shards.

Nothing else in the library imports this subpackage.
"""
