"""Shared pieces of the corpus jobs: text columns computed in Arrow batches, and tables kept."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tablediff.sources.fs import checkpoint_folder

ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
SLICE_BYTES = 2 << 20
#: Bytes of rows that Spark sends to Python at once, and the setting that says so.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bits of an IdFilter; its size never depends on the data.
FILTER_BITS = 1 << 27


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about SLICE_BYTES of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def id_hash(row_id: str) -> Column:
    return F.xxhash64(column(row_id).cast("long"))


class IdFilter:
    """A bitmap of ids, small enough to send to every task.

    It tells surely that an id is not among those it was built from. Joins use it to leave most
    rows of a large table where they are; the more ids it holds, the fewer rows it spares, but
    the join after it stays exact.
    """

    def __init__(self, ids: DataFrame):
        bit = F.pmod(id_hash(ids.columns[0]), F.lit(FILTER_BITS))
        words = (ids.select(F.floor(bit / 32).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.words, self.bits = (words.column(i).to_numpy().astype(t) for i, t in ((0, np.int64), (1, np.uint32)))

    def test(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from hashes (xxhash64 of the ids) to whether each id may be in the filter."""
        table = np.zeros(FILTER_BITS // 32, np.uint32)
        table[self.words] = self.bits

        def may_hold(hashes: np.ndarray) -> np.ndarray:
            at = hashes % FILTER_BITS
            return (table[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1

        return may_hold

    def split(self, rows: DataFrame, row_id: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose id may be in the filter, and those whose id is not."""
        names, schema = rows.columns, rows.schema
        hashed = rows.withColumn(free_name(rows, "hash"), id_hash(row_id))

        def part(wanted: bool) -> DataFrame:
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                may_hold = self.test()
                for b in batches:
                    yield pa.RecordBatch.from_arrays(b.columns[:-1], names=names).filter(pa.array(may_hold(b.column(len(names)).to_numpy()) == wanted))

            return hashed.mapInArrow(run, schema)

        return part(True), part(False)


def bound_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in batches of about BATCH_BYTES, unless it has a bound of its own.

    Spark's default is 64 MB, which every task holds several times over, in the JVM and in Python.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_texts(docs: DataFrame, text: str, fields: dict[str, str], start: Callable, keep: list[str] | None = None,
              only: tuple[IdFilter, str] | None = None) -> DataFrame:
    """``keep`` columns of every row (all by default) plus ``fields`` computed from its text.

    ``start()`` runs once in each task and returns a function from a list of texts (NULL is
    the empty text) to one sequence of values per field. A field replaces a kept column of
    the same name. Rows pass through one by one, so nothing is shuffled. With ``only``, a
    filter and the name of an id, rows whose id is surely not in the filter are left out.
    """
    bound_batches(docs.sparkSession)
    new = {f.lower() for f in fields}
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(*map(column, names), *([] if text in names else [column(text)]))
    at, width = source.columns.index(text), len(names)
    asked = source if only is None else docs.select(*map(column, source.columns), id_hash(only[1]).alias(free_name(source, "hash")))
    added = [StructField(n, _parse_datatype_string(t)) for n, t in fields.items()]
    types = [ARROW[t] for t in fields.values()]
    out_names = names + list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        may_hold = only and only[0].test()
        for batch in batches:
            if may_hold:
                batch = batch.filter(pa.array(may_hold(batch.column(batch.num_columns - 1).to_numpy())))
            for part in slices(batch, at):
                values = compute([t or "" for t in part.column(at).to_pylist()])
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:width] + made, names=out_names)

    return asked.mapInArrow(run, StructType([source.schema[n] for n in names] + added))


def keep_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, where it outlives executors."""
    checkpoint_folder(df.sparkSession)
    df = df.persist(StorageLevel.DISK_ONLY)
    kept = df.checkpoint()
    df.unpersist()
    return kept


def held_out(doc_id: str) -> Column:
    """Whether a document is kept away from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(column(doc_id).cast("string")) % 5 == 0, F.lit(False))
