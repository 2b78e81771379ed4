"""Column selection and layout alignment before two tables are compared.

Tables are compared by position by default: the n-th column of A is compared with the
n-th column of B whatever their names and types. Alignment turns both tables into the same
*key layout*, the positional columns ``_k0 … _k{n-1}`` that the tally groups on, and keeps
enough information to give each side its own column names back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import comparable, contains_float, needs_rewrite

log = logging.getLogger(__name__)


def quoted(name: str) -> Column:
    """A column reference that works for any name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_columns(df: DataFrame, names, table: str = "table") -> tuple[DataFrame, list[str]]:
    """Drop top-level columns whose names equal a listed name exactly, case included.

    Returns the remaining columns in table order and the listed names that matched no
    column; each of those is logged as a warning and otherwise ignored. An empty list
    keeps every column, and excluding every column leaves rows with no columns.
    """
    names = list(names or [])
    present = set(df.columns)
    unmatched = [n for n in names if n not in present]
    for n in unmatched:
        log.warning("Column %r not found in %s; nothing excluded for it", n, table)
    drop = set(names)
    kept = [c for c in df.columns if c not in drop]
    if len(kept) == len(df.columns):
        return df, unmatched
    return df.select(*[quoted(c) for c in kept]), unmatched


@dataclass
class KeyColumn:
    """One compared position: how each side's cell becomes the shared key."""

    position: int
    name: str  # the name reported for this position (A's name)
    name_a: str | None
    name_b: str | None
    type_a: T.DataType | None
    type_b: T.DataType | None
    key_type: T.DataType
    as_text: bool  # both sides compared as text because their types differ

    @property
    def key(self) -> str:
        return f"_k{self.position}"

    @property
    def carry(self) -> bool:
        """Whether each side's own cell must be kept next to the key.

        The key loses the cell's exact form when it is cast to text, when it is a map or
        variant, and when it holds floats (Spark stores -0.0 in a group key as 0.0).
        """
        types = [t for t in (self.type_a, self.type_b) if t is not None]
        return self.as_text or any(contains_float(t) or needs_rewrite(t) for t in types)


@dataclass
class Layout:
    """How two tables line up for comparison."""

    columns: list[KeyColumn]
    width_a: int
    width_b: int
    by: str
    only_a: list[str] = field(default_factory=list)
    only_b: list[str] = field(default_factory=list)
    retyped: list[str] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.key for c in self.columns]

    @property
    def same_width(self) -> bool:
        return self.by == "name" or self.width_a == self.width_b


def _key_expr(col: Column, own: T.DataType | None, as_text: bool) -> Column:
    if own is None:
        return F.lit(None).cast("string")
    if as_text:
        return comparable(col, own).cast("string") if needs_rewrite(own) else col.cast("string")
    return comparable(col, own)


def align(a: DataFrame, b: DataFrame, by: str = "position") -> Layout:
    """Work out which cells are compared with which.

    ``by="position"`` pairs columns by position, as a plain comparison of two outputs does;
    a position present on one side only is compared with NULL, and a width marker in the
    key keeps rows of different widths from ever matching. ``by="name"`` compares only the
    columns both tables have, by exact name, in A's order. In both cases a position whose
    types differ is compared as text, so int ``5000`` equals string ``'5000'``.
    """
    fa, fb = a.schema.fields, b.schema.fields
    cols: list[KeyColumn] = []
    if by == "position":
        for i in range(max(len(fa), len(fb))):
            x = fa[i] if i < len(fa) else None
            y = fb[i] if i < len(fb) else None
            ta = x.dataType if x else None
            tb = y.dataType if y else None
            as_text = ta is not None and tb is not None and ta != tb
            if ta is None or tb is None:
                key_type = T.StringType() if (ta or tb) is None else (ta or tb)
                as_text = False
            else:
                key_type = T.StringType() if as_text else ta
            cols.append(
                KeyColumn(i, (x or y).name, x.name if x else None, y.name if y else None,
                          ta, tb, key_type, as_text)
            )
        only_a = [f.name for f in fa[len(fb):]]
        only_b = [f.name for f in fb[len(fa):]]
        retyped = [c.name for c in cols if c.as_text]
        return Layout(cols, len(fa), len(fb), by, only_a, only_b, retyped)
    if by == "name":
        types_b = {f.name: f.dataType for f in fb}
        shared = [f for f in fa if f.name in types_b]
        for i, f in enumerate(shared):
            tb = types_b[f.name]
            as_text = f.dataType != tb
            cols.append(
                KeyColumn(i, f.name, f.name, f.name, f.dataType, tb,
                          T.StringType() if as_text else f.dataType, as_text)
            )
        names_a = {f.name for f in fa}
        only_a = [f.name for f in fa if f.name not in types_b]
        only_b = [f.name for f in fb if f.name not in names_a]
        retyped = [c.name for c in cols if c.as_text]
        return Layout(cols, len(fa), len(fb), by, only_a, only_b, retyped)
    raise ValueError(f"unknown alignment {by!r}; use 'position' or 'name'")


def keyed(df: DataFrame, layout: Layout, side: str) -> DataFrame:
    """Project one side onto the key layout, keeping its own cells where they must be carried.

    The result has ``_w`` (the side's width, compared only by position), the keys
    ``_k*`` and, for carried positions, the side's own cell as ``_r*``.
    """
    exprs = []
    for c in layout.columns:
        own_name = c.name_a if side == "A" else c.name_b
        own_type = c.type_a if side == "A" else c.type_b
        if own_name is None:
            # The position exists on the other side only: compare it with a typed NULL.
            other = c.type_b if side == "A" else c.type_a
            exprs.append(_key_expr(F.lit(None).cast(other), other, c.as_text).alias(c.key))
            continue
        col = quoted(own_name)
        exprs.append(_key_expr(col, own_type, c.as_text).alias(c.key))
        if c.carry:
            exprs.append(col.alias(f"_r{c.position}"))
    width = layout.width_a if side == "A" else layout.width_b
    if layout.by == "name":
        width = len(layout.columns)
    return df.select(F.lit(width).alias("_w"), *exprs)


def schema_report(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per column name found in either table, saying how its layout changed.

    ``status`` is ``only_a`` or ``only_b`` for a column in one table, ``retyped`` when the
    types differ, ``moved`` when the types agree but the positions differ, else ``same``.
    Only the two schemas are read, so this is cheap before a large comparison.
    """
    pos_a = {f.name: (i + 1, f.dataType) for i, f in enumerate(a.schema.fields)}
    pos_b = {f.name: (i + 1, f.dataType) for i, f in enumerate(b.schema.fields)}
    names = list(pos_a) + [n for n in pos_b if n not in pos_a]
    rows = []
    for n in names:
        pa, ta = pos_a.get(n, (None, None))
        pb, tb = pos_b.get(n, (None, None))
        if pa is None:
            status = "only_b"
        elif pb is None:
            status = "only_a"
        elif ta != tb:
            status = "retyped"
        elif pa != pb:
            status = "moved"
        else:
            status = "same"
        rows.append((n, pa, pb, ta.simpleString() if ta else None,
                     tb.simpleString() if tb else None, status))
    schema = ("column_name string, position_a int, position_b int, type_a string, "
              "type_b string, status string")
    return spark.createDataFrame(rows, schema)
