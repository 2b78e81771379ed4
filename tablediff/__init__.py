"""tablediff: find exactly how two large tables differ, as Spark jobs.

The main entry points are :func:`tablediff.operators.tally.compare` for a lazy comparison
of two DataFrames and :func:`tablediff.plans.job.run_comparison` for the whole batch job
that writes differences, metrics and change reports.
"""

from tablediff.operators.tally import Comparison, compare

__all__ = ["Comparison", "compare"]
