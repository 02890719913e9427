"""Operators for preparing language-model training data: cleaning, searching, packing and storing text."""
