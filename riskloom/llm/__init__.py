"""Operators that prepare documents and conversations as language-model training data."""
