"""A comparison kept current while both tables arrive as streams.

Both inputs are read with Structured Streaming, tagged by side and unioned; a streaming
aggregation keeps the tally (each distinct row's count on each side) in the state store. No
watermark is set: a row may cancel a surplus copy on the other side however late it
arrives, so no state can be dropped, and late rows for an earlier date simply update it.

Every micro-batch emits the tally rows it changed (update mode). ``foreachBatch`` appends
them, tagged with the batch id, to an update log under the work folder. Because a replayed
batch writes the same rows under the same batch id, reading "the latest row per distinct row"
from the log is correct even if a batch was written twice, and nothing is ever deleted. The
query's checkpoint (offsets and state) lives next to the log, so a stopped run resumes where
it left off, neither losing nor double counting rows.

Readers turn the log into a tally and reuse the batch operators on it: surplus counts,
surplus rows and per-date match rates equal those of the batch comparison once every row has
arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators.tally import Comparison, compare
from tablediff.sources import fs


@dataclass
class StreamedComparison:
    """Where a streamed comparison keeps its progress and results."""

    work: str
    comparison: Comparison  # built on the static schemas; its tally comes from the log

    @property
    def log(self) -> str:
        return fs.join(self.work, "tally_log")

    @property
    def checkpoint(self) -> str:
        return fs.join(self.work, "checkpoint")


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of a folder; a single file is streamed from its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_stream_comparison(spark: SparkSession, path_a: str, path_b: str, work: str, exclude=(),
                            max_files_per_trigger: int | None = None):
    """Start (or resume, with the same ``work`` folder) the streaming tally of A against B.

    Returns the running query and the :class:`StreamedComparison` to read results from.
    """
    static_a, static_b = spark.read.parquet(path_a), spark.read.parquet(path_b)
    layout_cmp = compare(static_a, static_b, exclude=exclude)
    a = _stream(spark, path_a, static_a.schema, max_files_per_trigger)
    b = _stream(spark, path_b, static_b.schema, max_files_per_trigger)
    streamed = compare(a, b, exclude=exclude)
    tally = streamed.tally()
    result = StreamedComparison(work, layout_cmp)
    log_path = result.log

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_path)

    query = (tally.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", result.checkpoint))
    return query, result


def run_stream_comparison(spark: SparkSession, path_a: str, path_b: str, work: str, exclude=(),
                          max_files_per_trigger: int | None = None) -> StreamedComparison:
    """Process every row available now in both inputs, then stop; callable again to resume."""
    writer, result = start_stream_comparison(spark, path_a, path_b, work, exclude, max_files_per_trigger)
    writer.trigger(availableNow=True).start().awaitTermination()
    return result


def current_tally(spark: SparkSession, streamed: StreamedComparison) -> Comparison:
    """The comparison as of the last completed micro-batch."""
    c = streamed.comparison
    if not fs.exists(spark, streamed.log):
        empty = c.tally().limit(0)
        return Comparison(c.a, c.b, c.layout, c.strategy, c.excluded, c.unmatched_a, c.unmatched_b, empty)
    log = spark.read.parquet(streamed.log)
    keys = c.group_keys
    values = [x for x in log.columns if x not in keys and x != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    tally = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    return Comparison(c.a, c.b, c.layout, c.strategy, c.excluded, c.unmatched_a, c.unmatched_b, tally)
