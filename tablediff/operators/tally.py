"""The tally: one grouped count over both tables, from which every difference is read.

For a row occurring ``m`` times in A and ``n`` times in B, A's surplus is ``max(m - n, 0)``
and B's is ``max(n - m, 0)``. The tally groups the tagged union of A and B on all compared
cells and counts each side, so one shuffle answers both directions, every row metric and the
common rows. Spark combines duplicates in each task before the shuffle, so a row repeated a
billion times costs one shuffled record per task.

Two strategies build it:

* ``values`` (default) groups on the cells themselves. It is exact, and surplus rows come
  straight out of the tally with no second scan.
* ``fingerprint`` groups on a SHA-256 digest of each row's canonical text and fetches the
  surplus rows from the inputs afterwards with a semi join. Only 32-byte digests are
  shuffled, which pays off for wide rows such as long texts when the surplus is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import cell_token, fingerprint
from tablediff.operators.columns import Layout, align, exclude_columns, keyed, quoted
from tablediff.operators.matching import materialize
from tablediff.operators.noise import bag_sums

# Surplus copies of one distinct row are written out in chunks of at most this many rows,
# and chunks are spread over tasks, so a row repeated very often never lands in one task.
COPY_CHUNK = 10_000

# Columns after which the rows left by a search are written, so that it can end early.
STAGE = 4

SIDES = ("A", "B")
FINGERPRINT = "row_fingerprint"


def expand_copies(df: DataFrame, count: str, spread_by: list[str]) -> DataFrame:
    """Repeat each row ``count`` times (``count`` must be positive).

    Counts up to :data:`COPY_CHUNK` are expanded in place. Larger counts are first cut
    into chunks that are hash-distributed over tasks before each chunk is expanded.
    """
    n = F.col(count)
    light = df.where(n <= COPY_CHUNK).withColumn("_copy", F.explode(F.sequence(F.lit(1), n)))
    chunk = F.col("_chunk")
    heavy = (
        df.where(n > COPY_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / COPY_CHUNK).cast("int"))))
        .repartition(F.xxhash64(*[F.col(c) for c in spread_by], chunk))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(F.lit(COPY_CHUNK), n - chunk * COPY_CHUNK).cast("int"))),
        )
        .drop("_chunk")
    )
    return light.unionByName(heavy).drop("_copy")


@dataclass
class Comparison:
    """A keyless comparison of two tables with bag semantics.

    Build it with :func:`compare`. Every method returns a lazy DataFrame; nothing runs until
    the caller acts on it. Call :meth:`persist` when several results are read from one
    comparison, so the inputs are scanned and shuffled once.
    """

    a: DataFrame
    b: DataFrame
    layout: Layout
    strategy: str
    excluded: list[str]
    unmatched_a: list[str]
    unmatched_b: list[str]
    _tally: DataFrame | None = None
    _persisted: bool = False

    # ----- construction -------------------------------------------------------------

    def _keyed(self, side: str) -> DataFrame:
        df = keyed(self.a if side == "A" else self.b, self.layout, side)
        own = "a" if side == "A" else "b"
        for c in self.layout.columns:
            if c.carry and f"_r{c.position}" in df.columns:
                df = df.withColumnRenamed(f"_r{c.position}", f"_r{own}{c.position}")
        return df

    def key_types(self) -> dict:
        """The Spark type of every key column (maps become sorted entry lists)."""
        schema = self._keyed("A").schema
        return {f.name: f.dataType for f in schema.fields}

    def fingerprint_column(self) -> Column:
        types = self.key_types()
        cols = [(F.col("_w"), T.IntegerType())] + [(F.col(c.key), types[c.key]) for c in self.layout.columns]
        return fingerprint(cols)

    @property
    def group_keys(self) -> list[str]:
        return ["_w"] + self.layout.keys if self.strategy == "values" else ["_fp"]

    def tally(self) -> DataFrame:
        """One row per distinct row: its keys (or fingerprint) and its count on each side.

        Columns: ``_w`` and ``_k*`` (``values``) or ``_fp`` (``fingerprint``), then
        ``_ca`` and ``_cb``; with ``values`` also each side's own cells ``_ra*``/``_rb*``
        where the key does not keep their exact form.
        """
        if self._tally is not None:
            return self._tally
        ka = self._keyed("A").withColumn("_ca", F.lit(1)).withColumn("_cb", F.lit(0))
        kb = self._keyed("B").withColumn("_ca", F.lit(0)).withColumn("_cb", F.lit(1))
        if self.strategy == "values":
            both = ka.unionByName(kb, allowMissingColumns=True)
            carried = [c for c in both.columns if c.startswith("_r")]
            aggs = [F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb")]
            aggs += [F.first(c, ignorenulls=True).alias(c) for c in carried]
            self._tally = both.groupBy(*self.group_keys).agg(*aggs)
        elif self.strategy == "fingerprint":
            fa = ka.select(self.fingerprint_column().alias("_fp"), "_ca", "_cb")
            fb = kb.select(self.fingerprint_column().alias("_fp"), "_ca", "_cb")
            self._tally = fa.unionByName(fb).groupBy("_fp").agg(
                F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb")
            )
        else:
            raise ValueError(f"unknown strategy {self.strategy!r}; use 'values' or 'fingerprint'")
        return self._tally

    def shares_schema(self) -> bool:
        """True when both sides have the same column names and types, position by position."""
        return self.a.schema == self.b.schema

    def count_columns(self) -> list[Column]:
        """The whole-table counts as aggregate expressions over the tally."""
        zero = F.lit(0).cast("long")
        return [
            F.coalesce(F.sum("_ca"), zero).cast("long").alias("rows_a"),
            F.coalesce(F.sum("_cb"), zero).cast("long").alias("rows_b"),
            F.count_if(F.col("_ca") > 0).alias("distinct_a"),
            F.count_if(F.col("_cb") > 0).alias("distinct_b"),
            F.coalesce(F.sum(F.greatest(F.col("_ca") - F.col("_cb"), F.lit(0))), zero).cast("long").alias("surplus_a"),
            F.coalesce(F.sum(F.greatest(F.col("_cb") - F.col("_ca"), F.lit(0))), zero).cast("long").alias("surplus_b"),
            F.coalesce(F.sum(F.least("_ca", "_cb")), zero).cast("long").alias("same"),
        ]

    def observe_counts(self, observation) -> None:
        """Collect the whole-table counts into ``observation`` while the tally is next read.

        The next action on any result of this comparison (a write of the surplus rows, say)
        also fills the observation, so no separate pass is needed for the metrics.
        """
        self._tally = self.tally().observe(observation, *self.count_columns())

    def persist(self) -> "Comparison":
        """Keep the tally in executor memory and disk until :meth:`unpersist`.

        Lost blocks are recomputed from the inputs, so a lost executor costs time only.
        """
        if not self._persisted:
            self._tally = self.tally().persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted = True
        return self

    def unpersist(self) -> None:
        if self._persisted and self._tally is not None:
            self._tally.unpersist()
            self._persisted = False

    # ----- surplus rows ---------------------------------------------------------------

    def _side_columns(self, side: str, union: bool) -> list[Column]:
        """Expressions giving a side's cells from its tally row.

        With ``union`` the names are the reported ones and positions compared as text stay
        text, so both sides share one schema; otherwise each side gets its own names and
        types back and positions it lacks are left out.
        """
        own = "a" if side == "A" else "b"
        out = []
        for c in self.layout.columns:
            name = c.name if union else (c.name_a if side == "A" else c.name_b)
            if name is None:
                continue
            if c.as_text and union:
                out.append(F.col(c.key).alias(name))
            elif c.carry:
                out.append(F.col(f"_r{own}{c.position}").alias(name))
            else:
                out.append(F.col(c.key).alias(name))
        return out

    def _surplus_expr(self, side: str) -> Column:
        return (F.col("_ca") - F.col("_cb")) if side == "A" else (F.col("_cb") - F.col("_ca"))

    def _distinct_surplus_keyed(self, side: str) -> DataFrame:
        """Tally-shaped rows (keys, carried cells, ``_s``) of a side's distinct surplus rows."""
        t = self.tally()
        s = self._surplus_expr(side)
        if self.strategy == "values":
            return t.where(s > 0).withColumn("_s", s)
        surplus = t.where(s > 0).select("_fp", s.alias("_s"))
        rows = self._keyed(side).withColumn("_fp", self.fingerprint_column())
        # Only rows whose digest has a surplus are fetched (AQE broadcasts the digests when
        # they turn out small); copies of one row then collapse to one, in each task first.
        firsts = [F.first(c).alias(c) for c in rows.columns if c != "_fp"] + [F.first("_s").alias("_s")]
        one = rows.join(surplus, "_fp").groupBy("_fp").agg(*firsts)
        own = "a" if side == "A" else "b"
        for c in self.layout.columns:
            if c.carry and f"_r{own}{c.position}" not in one.columns:
                one = one.withColumn(f"_r{own}{c.position}", F.lit(None))
        return one

    def distinct_surplus(self, side: str, union: bool = False, with_fingerprint: bool = False) -> DataFrame:
        """One row per distinct row with positive surplus on ``side``: its cells and ``surplus``."""
        d = self._distinct_surplus_keyed(side)
        cols = self._side_columns(side, union)
        if with_fingerprint:
            fp = F.col("_fp") if "_fp" in d.columns else self.fingerprint_column()
            cols = cols + [fp.alias("row_fingerprint")]
        return d.select(*cols, F.col("_s").cast("long").alias("surplus"))

    def surplus_rows(self, side: str, union: bool = False, with_fingerprint: bool = False) -> DataFrame:
        """A side's surplus rows, one row per surplus copy, with the side's own schema."""
        d = self._distinct_surplus_keyed(side)
        spread = [c for c in d.columns if c.startswith("_k") or c == "_fp"][:8]
        marks = self._fingerprint_mark(d) if with_fingerprint else []
        return expand_copies(d.withColumns(dict(marks)), "_s", spread).select(
            *self._side_columns(side, union), *[F.col(name).alias(FINGERPRINT) for name, _ in marks])

    def _fingerprint_mark(self, d: DataFrame) -> list[tuple[str, Column]]:
        """The fingerprint of each tally row under a name of its own, computed once for all copies."""
        if FINGERPRINT in self.layout.names:
            raise ValueError(f"the inputs have a column named {FINGERPRINT}; exclude or rename it")
        return [("_mark", F.col("_fp") if "_fp" in d.columns else self.fingerprint_column())]

    @property
    def side_name(self) -> str:
        """The name of the column that tells a surplus row's side: ``side``, or that with underscores if taken."""
        name, taken = "side", {n.lower() for n in self.layout.names}
        while name in taken:
            name += "_"
        return name

    def surplus_both_sides(self) -> DataFrame:
        """Tally rows with any surplus, tagged with the side holding it and its size ``_s``.

        A distinct row has surplus on at most one side, so one pass over the tally serves
        both directions and the tally is computed once.
        """
        t = self.tally().where(F.col("_ca") != F.col("_cb"))
        return (t.withColumn("_side", F.when(F.col("_ca") > F.col("_cb"), F.lit("A")).otherwise(F.lit("B")))
                .withColumn("_s", F.abs(F.col("_ca") - F.col("_cb"))))

    def union_columns(self) -> list[Column]:
        """Cells of a tally row in the shared schema, taken from the side that has the surplus."""
        out = []
        for c in self.layout.columns:
            if c.carry and not c.as_text:
                own = F.when(F.col("_side") == "A", F.col(f"_ra{c.position}")).otherwise(F.col(f"_rb{c.position}"))
                out.append(own.alias(c.name))
            else:
                out.append(F.col(c.key).alias(c.name))
        return out

    def diff_rows(self, with_fingerprint: bool = False) -> DataFrame:
        """Both sides' surplus rows in one table, tagged 'A' or 'B' in the first column (``side_name``).

        ``with_fingerprint`` adds ``row_fingerprint``, by which change records name their rows.
        """
        if self.strategy != "values":
            parts = [self.surplus_rows(s, union=True, with_fingerprint=with_fingerprint).select(F.lit(s).alias(self.side_name), "*") for s in SIDES]
            return parts[0].unionByName(parts[1])
        d = self.surplus_both_sides()
        marks = self._fingerprint_mark(d) if with_fingerprint else []
        spread = ["_side"] + self.layout.keys[:8]
        return expand_copies(d.withColumns(dict(marks)), "_s", spread).select(
            F.col("_side").alias(self.side_name), *self.union_columns(), *[F.col(name).alias(FINGERPRINT) for name, _ in marks])

    def distinct_diff_rows(self) -> DataFrame:
        """One row per side and distinct surplus row, with its ``surplus``."""
        if self.strategy != "values":
            parts = [
                self.distinct_surplus(s, union=True).select(F.lit(s).alias(self.side_name), "*") for s in SIDES
            ]
            return parts[0].unionByName(parts[1])
        d = self.surplus_both_sides()
        return d.select(F.col("_side").alias(self.side_name), *self.union_columns(),
                        F.col("_s").cast("long").alias("surplus"))

    def fingerprint_surplus(self) -> DataFrame:
        """Surplus per row fingerprint in both directions, without fetching any row."""
        t = self.tally()
        fp = F.col("_fp") if self.strategy == "fingerprint" else self.fingerprint_column()
        return t.where(F.col("_ca") != F.col("_cb")).select(
            fp.alias("fingerprint"),
            F.greatest(self._surplus_expr("A"), F.lit(0)).cast("long").alias("surplus_a"),
            F.greatest(self._surplus_expr("B"), F.lit(0)).cast("long").alias("surplus_b"),
        )

    def common_rows(self) -> DataFrame:
        """Rows both sides hold, ``min(m, n)`` copies each, with A's cells."""
        if self.strategy != "values":
            raise ValueError("common rows need the values strategy")
        t = self.tally().withColumn("_s", F.least("_ca", "_cb")).where(F.col("_s") > 0)
        spread = self.layout.keys[:8]
        return expand_copies(t, "_s", spread).select(*self._side_columns("A", union=True))

    def unshared_value_rows(self) -> DataFrame:
        """A's rows (copies kept) none of whose cells occurs in the same column of a common row.

        Stricter than removing the common rows: a row sharing only one cell with any common row is
        dropped. Columns are looked at one after the other, those with few common values first, so that
        most rows are gone before any long text is compared, and texts meet as digests. The tally is
        written to the checkpoint folder once, which reads each input once.
        """
        if self.strategy != "values":
            raise ValueError("unshared value rows need the values strategy")
        types = self.key_types()
        tally = materialize(self.tally())
        common = tally.where("_ca > 0 and _cb > 0")
        rows = tally.where("_ca > 0 and _cb = 0")
        tokens = {c.key: cell_token(F.col(c.key), types[c.key]) for c in self.layout.columns}
        if tokens:
            values = common.agg(*[F.approx_count_distinct(F.xxhash64(t)).alias(k) for k, t in tokens.items()]).first().asDict()
            for n, key in enumerate(sorted(tokens, key=values.get), 1):
                digest = F.sha2(tokens[key], 256)
                rows = rows.withColumn("_cell", digest).join(common.select(digest.alias("_cell")).distinct(), "_cell", "left_anti").drop("_cell")
                if n % STAGE == 0 and n < len(tokens):
                    rows = materialize(rows)
                    if rows.isEmpty():
                        break
        return expand_copies(rows, "_ca", self.layout.keys[:8]).select(*self._side_columns("A", union=True))

    def copies(self) -> DataFrame:
        """Every distinct row with its copy counts ``copies_a`` and ``copies_b``."""
        if self.strategy != "values":
            raise ValueError("copy counts per row need the values strategy")
        cells = []
        for c in self.layout.columns:
            if c.carry and not c.as_text:
                # a row present only in B carries B's own cell where A's is missing
                cells.append(F.coalesce(F.col(f"_ra{c.position}"), F.col(f"_rb{c.position}")).alias(c.name))
            else:
                cells.append(F.col(c.key).alias(c.name))
        return self.tally().select(*cells, F.col("_ca").cast("long").alias("copies_a"),
                                   F.col("_cb").cast("long").alias("copies_b"))

    # ----- metrics --------------------------------------------------------------------

    def counts(self) -> DataFrame:
        """One row of whole-table counts, computed in a single aggregation of the tally.

        ``rows_a``/``rows_b`` count copies; ``distinct_a``/``distinct_b`` count different
        rows (NULLs included); ``surplus_a``/``surplus_b`` sum the surpluses; ``same`` sums
        ``min(m, n)``, which equals both ``rows_a - surplus_a`` and ``rows_b - surplus_b``.
        """
        return self.tally().agg(*self.count_columns()).select(
            *[F.col(c).cast("long").alias(c) for c in
              ("rows_a", "rows_b", "distinct_a", "distinct_b", "surplus_a", "surplus_b", "same")],
            percent_of(F.col("same"), F.col("rows_a")).alias("same_percent"),
            F.lit(self.width_a).alias("columns_a"),
            F.lit(self.width_b).alias("columns_b"),
        )

    @property
    def width_a(self) -> int:
        return len(self.a.columns)

    @property
    def width_b(self) -> int:
        return len(self.b.columns)


def percent_of(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` floored to two decimals, NULL when ``whole`` is 0.

    Integer arithmetic keeps it exact: 53 of 100 gives 53.0 and 2 of 3 gives 66.66.
    """
    scaled = part.cast("long") * F.lit(10000)
    w = F.when(whole > 0, whole.cast("long"))
    return ((scaled - scaled % w) / w / F.lit(100.0)).cast("double")


def counts_under_exclusions(a: DataFrame, b: DataFrame, lists) -> DataFrame:
    """Whole-table counts of A against B for several exclusion lists, in one pass.

    Dropping a column from both sides is the same as setting it to NULL on both, so every row
    is unpivoted into one variant per list with that list's columns set to NULL, and a single
    tally grouped on (list, cells) serves all lists: one scan of each input instead of one
    per list. Returns ``list_index`` and the columns of :meth:`Comparison.counts` except the
    column counts.
    """
    base = compare(a, b)
    layout = base.layout
    by_name = {c.name: c for c in layout.columns}

    def variants(side: str, one: int, two: int) -> DataFrame:
        k = keyed(a if side == "A" else b, layout, side)
        structs = []
        for i, names in enumerate(lists):
            drop = {by_name[n].key for n in names if n in by_name}
            cells = [(F.lit(None).cast(k.schema[key].dataType) if key in drop else F.col(key)).alias(key)
                     for key in layout.keys]
            structs.append(F.struct(F.lit(i).alias("list_index"), F.col("_w").alias("_w"), *cells))
        return k.select(F.inline(F.array(*structs)), F.lit(one).alias("_ca"), F.lit(two).alias("_cb"))

    t = (variants("A", 1, 0).unionByName(variants("B", 0, 1))
         .groupBy("list_index", "_w", *layout.keys).agg(F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb")))
    zero = F.lit(0).cast("long")
    per = t.groupBy("list_index").agg(
        F.coalesce(F.sum("_ca"), zero).cast("long").alias("rows_a"),
        F.coalesce(F.sum("_cb"), zero).cast("long").alias("rows_b"),
        F.count_if(F.col("_ca") > 0).alias("distinct_a"),
        F.count_if(F.col("_cb") > 0).alias("distinct_b"),
        F.sum(F.greatest(F.col("_ca") - F.col("_cb"), F.lit(0))).cast("long").alias("surplus_a"),
        F.sum(F.greatest(F.col("_cb") - F.col("_ca"), F.lit(0))).cast("long").alias("surplus_b"),
        F.sum(F.least("_ca", "_cb")).cast("long").alias("same"),
    )
    return per.withColumn("same_percent", percent_of(F.col("same"), F.col("rows_a")))


def compare(
    a: DataFrame,
    b: DataFrame,
    exclude=(),
    by: str = "position",
    strategy: str = "values",
) -> Comparison:
    """Set up the comparison of A with B.

    ``exclude`` names top-level columns dropped from both sides first (exact names; names
    that match nothing are ignored with a warning). ``by`` chooses positional or by-name
    alignment and ``strategy`` how the tally is built; see the module notes.
    """
    a2, ua = exclude_columns(a, exclude, "A")
    b2, ub = exclude_columns(b, exclude, "B")
    layout = align(a2, b2, by)
    return Comparison(a2, b2, layout, strategy, list(exclude or []), ua, ub)


def compare_buckets(a: DataFrame, b: DataFrame, bucket: str, exclude=()) -> Comparison:
    """The comparison of the rows in those buckets only that differ, for tables that are nearly equal.

    A bucket is a value of the column ``bucket`` (a date, an account) that both tables have under that name
    and at the same position. A first pass gives each bucket a checksum per side that doesn't depend on the row order
    (126 bits), and only rows of unequal buckets are then shuffled and compared cell by cell. Surplus rows
    are those of :func:`compare`; row counts leave out the equal buckets. It pays if differences
    are few or lie close together, as both tables are read twice.
    """
    a, _ = exclude_columns(a, exclude, "A")
    b, _ = exclude_columns(b, exclude, "B")
    whole = compare(a, b)
    column = next((c for c in whole.layout.columns if c.name_a == c.name_b == bucket), None)
    if column is None or column.as_text:
        raise ValueError(f"column {bucket} must stand at the same position, with the same type, in both tables")
    types = whole.key_types()
    row = F.concat(*[cell_token(F.col(c.key), types[c.key]) for c in whole.layout.columns])
    weighed = lambda side, one: whole._keyed(side).select(F.col(column.key).alias("_bucket"), row.alias("_row"), F.lit(one).cast("long").alias("_weight"))
    sums = weighed("A", 1).unionByName(weighed("B", -1)).groupBy("_bucket").agg(F.array(*bag_sums(F.col("_row"), F.col("_weight"))).alias("_sums"))
    unequal = materialize(sums.where(F.exists("_sums", lambda s: s != 0) | F.lit(whole.width_a != whole.width_b)).select("_bucket"))
    kept = [df.join(unequal, quoted(bucket).eqNullSafe(F.col("_bucket")), "left_semi") for df in (a, b)]
    return compare(*kept)


__all__ = ["Comparison", "compare", "compare_buckets", "counts_under_exclusions", "expand_copies", "percent_of", "COPY_CHUNK"]
