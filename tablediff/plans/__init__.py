"""Whole jobs and the project's reconciliation queries built from the operators."""
