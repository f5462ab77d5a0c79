"""Operators for preparing language-model training text from large document tables."""
