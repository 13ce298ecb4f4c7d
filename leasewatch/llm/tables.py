"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning single-file input because it is often not splittable."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
