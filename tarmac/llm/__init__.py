"""Operators that clean, filter and deduplicate text corpora before language-model training."""
