"""Writers for the outputs of a comparison, and readers that give them back unchanged.

* Differences as Parquet: the rows as they are, refusing an existing path.
* Differences as CSV with a header, written so that reading them back with
  :func:`read_csv_lossless` gives exactly the rows written: every cell is written as text
  Spark can parse back (timestamps to the microsecond, doubles in full, lists and structs as
  JSON, binary as hex), spaces and tabs at either end are kept, and NULL is told apart from
  empty text. The schema is stored next to the files as ``_schema.json``.
* Metrics as one JSON object with groups ``A``, ``B`` and ``general``.
* Change reports as JSON records, one per distinct surplus row.

All writes are Spark jobs whose files appear only when the write commits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import JSON_OPTIONS
from tablediff.operators.columns import quoted
from tablediff.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
}
# NULL is written as an empty field and empty text as a quoted empty field ``""``. Spark's
# reader turns a quoted empty field into its ``emptyValue``; reading it as a lone NUL
# character tells it apart from NULL. Text that itself starts with NUL is written with one
# more NUL in front, so the marker never clashes with real text.
EMPTY_MARK = "\u0000"
# Beside a lone column, so that its NULLs are no blank lines, which readers skip.
ROW_MARK = "_row"
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def _csv_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(col.startswith(EMPTY_MARK), F.concat(F.lit(EMPTY_MARK), col)).otherwise(col)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(col, JSON_OPTIONS)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    return col.cast("string")


def _from_csv_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return (F.when(col == EMPTY_MARK, F.lit(""))
                .when(col.startswith(EMPTY_MARK), F.substring(col, 2, 1 << 30))
                .otherwise(col))
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.from_json(col, dtype, JSON_OPTIONS)
    if isinstance(dtype, T.BinaryType):
        return F.unhex(col)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(col.cast("long"))
    return col.cast(dtype)


def _csv_columns(schema: T.StructType) -> list[Column]:
    texts = [_csv_text(quoted(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return texts if len(texts) > 1 else [*texts, F.lit("1").alias(ROW_MARK)]


def write_csv_lossless(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header so that :func:`read_csv_lossless` restores it exactly."""
    if fs.exists(spark, path):
        raise FileExistsError(f"Output {path} already exists")
    df.select(*_csv_columns(df.schema)).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    fs.write_text(spark, fs.join(path, "_schema.json"), df.schema.json())


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv_lossless` back with its written schema."""
    if schema is None:
        schema = T.StructType.fromJson(json.loads(fs.read_text(spark, fs.join(path, "_schema.json"))))
    names = schema.names if len(schema.names) > 1 else [*schema.names, ROW_MARK]
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    raw = spark.read.schema(as_text).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[_from_csv_text(quoted(f.name), f.dataType).alias(f.name) for f in schema.fields])


def write_differences(spark: SparkSession, df: DataFrame, path: str, out_format: str) -> None:
    """Write one side's surplus rows in the requested output format."""
    if out_format == "parquet":
        write_parquet(df, path)
    elif out_format == "csv":
        write_csv_lossless(spark, df, path)
    else:
        raise ValueError(f"unknown output format {out_format!r}; use 'parquet' or 'csv'")


def write_differences_by_side(spark: SparkSession, df: DataFrame, path: str, out_format: str,
                              sides=("A", "B")) -> None:
    """Write rows whose first column tells their side in one job, one folder per side.

    The folder is named after the column and the side, such as ``side=A``. A side without rows
    still gets a folder holding the schema, so every side reads back as a table.
    """
    side_name = df.columns[0]
    if fs.exists(spark, path):
        raise FileExistsError(f"Output {path} already exists")
    rows = df.drop(side_name).schema
    if out_format == "parquet":
        df.write.mode("errorifexists").partitionBy(side_name).parquet(path)
    elif out_format == "csv":
        (df.select(*_csv_columns(rows), side_name).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
         .partitionBy(side_name).csv(path))
    else:
        raise ValueError(f"unknown output format {out_format!r}; use 'parquet' or 'csv'")
    for side in sides:
        folder = fs.join(path, f"{side_name}={side}")
        if not fs.exists(spark, folder):
            empty = spark.createDataFrame([], rows)
            if out_format == "parquet":
                empty.write.parquet(folder)
                continue
            fs.mkdirs(spark, folder)
        if out_format == "csv":
            fs.write_text(spark, fs.join(folder, "_schema.json"), rows.json())


def read_differences(spark: SparkSession, path: str, out_format: str) -> DataFrame:
    if out_format == "parquet":
        return spark.read.parquet(path)
    return read_csv_lossless(spark, path)


# Key names of the metrics object, group by group, in the order they are written.
METRICS_KEYS = {
    "A": ["row count", "column count", "rows not present in B", "unique rows count"],
    "B": ["row count", "column count", "rows not present in A", "unique rows count"],
    "general": ["same records count", "same records percent to A", "excluded columns"],
}

METRICS_SCHEMA = T.StructType([
    T.StructField("A", T.StructType([
        T.StructField("row count", T.LongType()),
        T.StructField("column count", T.IntegerType()),
        T.StructField("rows not present in B", T.LongType()),
        T.StructField("unique rows count", T.LongType()),
    ])),
    T.StructField("B", T.StructType([
        T.StructField("row count", T.LongType()),
        T.StructField("column count", T.IntegerType()),
        T.StructField("rows not present in A", T.LongType()),
        T.StructField("unique rows count", T.LongType()),
    ])),
    T.StructField("general", T.StructType([
        T.StructField("same records count", T.LongType()),
        T.StructField("same records percent to A", T.DoubleType()),
        T.StructField("excluded columns", T.StringType()),
    ])),
])


def metrics_object(counts: DataFrame, excluded: list[str]) -> DataFrame:
    """The metrics as one row of three struct columns, named as in the JSON object."""
    return counts.select(
        F.struct(
            F.col("rows_a").alias("row count"),
            F.col("columns_a").cast("int").alias("column count"),
            F.col("surplus_a").alias("rows not present in B"),
            F.col("distinct_a").alias("unique rows count"),
        ).alias("A"),
        F.struct(
            F.col("rows_b").alias("row count"),
            F.col("columns_b").cast("int").alias("column count"),
            F.col("surplus_b").alias("rows not present in A"),
            F.col("distinct_b").alias("unique rows count"),
        ).alias("B"),
        F.struct(
            F.col("same").alias("same records count"),
            F.col("same_percent").alias("same records percent to A"),
            F.lit(", ".join(excluded)).alias("excluded columns"),
        ).alias("general"),
    )


def write_json(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Write rows as JSON Lines, keeping NULL fields as ``null``; in one file only if they are few."""
    (df.coalesce(1) if one_file else df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics object back and flatten it to one row of named columns."""
    m = spark.read.schema(METRICS_SCHEMA).json(path)
    return m.select(
        F.col("A.`row count`").alias("a_row_count"),
        F.col("A.`column count`").alias("a_column_count"),
        F.col("A.`rows not present in B`").alias("a_not_present"),
        F.col("A.`unique rows count`").alias("a_unique_rows"),
        F.col("B.`row count`").alias("b_row_count"),
        F.col("B.`column count`").alias("b_column_count"),
        F.col("B.`rows not present in A`").alias("b_not_present"),
        F.col("B.`unique rows count`").alias("b_unique_rows"),
        F.col("general.`same records count`").alias("same_count"),
        F.col("general.`same records percent to A`").alias("same_percent"),
        F.col("general.`excluded columns`").alias("excluded_columns"),
    )


CHANGES_SCHEMA = T.StructType([
    T.StructField("inputLeftHash", T.StringType()),
    T.StructField("inputRightHash", T.StringType()),
    T.StructField("diffs", T.ArrayType(T.StructType([
        T.StructField("columnName", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]))),
])


def change_records(report: DataFrame) -> DataFrame:
    """Change-report rows as the written records: both fingerprints and the changed cells."""
    return report.select(
        F.col("left_fingerprint").alias("inputLeftHash"),
        F.col("right_fingerprint").alias("inputRightHash"),
        F.col("diffs"),
    )


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGES_SCHEMA).json(path)
