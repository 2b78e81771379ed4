"""From raw documents to training sequences in five stages.

``STAGES`` lists (name, function). A function takes the session, the documents that the stage
before it kept and the folder of tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm import ngram_join, packing, quality_classifier, quality_rules, secret_scan
from tablediff.llm.rows import column, free_name
from tablediff.sources.fs import join, work_folder


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep what the quality classifier accepts, fitted on the labelled documents among ``docs``.

    A NULL text is scored as the empty text, like any other.
    """
    score = free_name(docs, "quality_score")
    model = quality_classifier.fit_quality(docs, spark.read.parquet(join(tables_dir, "labels.parquet")))
    return quality_classifier.score_quality(docs, model, out=score).where(column(score) >= quality_classifier.ACCEPTED).select(*map(column, docs.columns))


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep what the quality rules' votes accept; texts of fewer than 50 words, NULL and empty ones too, go."""
    prefix = "rules_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    return quality_rules.judge(docs, prefix=prefix).where(column(prefix + "kept")).select(*map(column, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and rows without an id."""
    return ngram_join.without_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in the texts; ``n_chars`` follows the new text."""
    masked = secret_scan.redact_secrets(docs).select(*map(column, docs.columns))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences; a NULL or empty text is its end id alone."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared work folder before the next."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(join(tables_dir, "documents.parquet"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(join(folder, str(k)))
        docs = spark.read.parquet(join(folder, str(k)))
    return docs
