"""Approximate counts stay within their stated error of the exact counts."""

from __future__ import annotations

from tablediff.plans import ledger, ledger_breakdown


def by_side(df, col):
    return {r.side: r[col] for r in df.collect()}


def test_approximate_counts_within_bounds(spark, tables):
    folder = tables["sf0.01"]
    exact_distinct = by_side(ledger.distinct_row_count(spark, folder), "distinct_rows")
    estimate = by_side(ledger_breakdown.approx_distinct_row_count(spark, folder), "estimate")
    for side in "AB":
        assert abs(estimate[side] - exact_distinct[side]) <= 0.02 * exact_distinct[side]
    exact_surplus = by_side(ledger.diff_counts(spark, folder), "surplus_rows")
    approx_surplus = by_side(ledger_breakdown.approx_diff_counts(spark, folder), "surplus_rows")
    for side in "AB":
        assert approx_surplus[side] <= exact_surplus[side]
        assert exact_surplus[side] - approx_surplus[side] <= 0.001 * exact_surplus[side]
    exact = ledger.match_rate(spark, folder).first()
    approx = ledger_breakdown.approx_match_rate(spark, folder).first()
    assert abs(approx.same_count - exact.same_count) <= 0.001 * exact.same_count
    assert abs(approx.same_percent - exact.same_percent) <= 0.001 * exact.same_percent
