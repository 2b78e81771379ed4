"""Agreed changes: differences that a migration is meant to make, taken out of a comparison.

A rule rewrites the cells of one column, on both sides alike. Rows that then agree are explained,
and only the others remain as surplus.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablediff.operators.tally import Comparison

Rule = Callable[[Column], Column]


def trimmed(col: Column) -> Column:
    """Without spaces (U+0020) at either end."""
    return F.trim(col)


def right_trimmed(col: Column) -> Column:
    """Without spaces (U+0020) at the end."""
    return F.rtrim(col)


def ascii_upper(col: Column) -> Column:
    """With the letters a-z as A-Z and all others as they are."""
    return F.translate(col, string.ascii_lowercase, string.ascii_uppercase)


def to_millisecond(col: Column) -> Column:
    """A timestamp without what lies below the millisecond."""
    below = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long") % 1000
    return F.timestamp_add("MICROSECOND", -below.cast("int"), col)


def sorted_items(col: Column) -> Column:
    """A list in ascending order, NULLs first and repeats kept."""
    return F.sort_array(col)


def after_rules(comparison: Comparison, rules: Mapping[str, Rule]) -> Comparison:
    """The comparison of both inputs with the rules applied to their cells, from the same single tally.

    Rows that agree as they are agree after the rules too, so the distinct rows of ``comparison`` are
    rewritten and counted again instead of the inputs. A rule names a column of A and must keep its
    type; columns that are compared as text because their types differ can't have one.
    """
    if comparison.strategy != "values":
        raise ValueError("rules need the values strategy")
    columns = {c.name: c for c in comparison.layout.columns}
    for name in rules:
        if name not in columns or columns[name].as_text:
            raise ValueError(f"no rule can apply to column {name}")
    before = comparison.tally()
    made = {}
    for name, rule in rules.items():
        c = columns[name]
        made |= {key: rule(F.col(key)) for key in (c.key, f"_ra{c.position}", f"_rb{c.position}") if key in before.columns}
    rewritten = before.withColumns(made)
    changed = [k for k in made if rewritten.schema[k].dataType != before.schema[k].dataType]
    if changed:
        raise ValueError(f"a rule changes the type of {changed}")
    carried = [c for c in before.columns if c.startswith("_r")]
    after = rewritten.groupBy(*comparison.group_keys).agg(
        F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb"), *[F.first(c, ignorenulls=True).alias(c) for c in carried])
    return Comparison(comparison.a, comparison.b, comparison.layout, "values", comparison.excluded, comparison.unmatched_a, comparison.unmatched_b, after)
