"""Reusable DataFrame operators: joins, counts, ranking, sketches, row numbering, log parsing."""
