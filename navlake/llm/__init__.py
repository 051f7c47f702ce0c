"""Operators that clean, match and encode text for training corpora."""
