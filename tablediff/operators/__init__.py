"""Relational operators of a comparison: exclusion, alignment, tally, metrics, matching."""
