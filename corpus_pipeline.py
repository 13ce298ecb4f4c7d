"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the input tables.
All but the last preserve their input columns, including any extra ones. Null text is treated as
empty and stays null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.llm.contamination import drop_contaminated
from leasewatch.llm.frames import materialize
from leasewatch.llm.near_duplicates import drop_near_duplicates
from leasewatch.llm.packing import pack_pieces, tokenize_into_pieces
from leasewatch.llm.quality import KEEP_THRESHOLD
from leasewatch.llm.queries import train_corpus_quality_model
from leasewatch.llm.secret_scan import SecretScanner
from leasewatch.llm.tables import read_documents, read_table

# Each task holds one batch and its token ids in memory: at most 64 MB.
_PIECES_PER_BATCH = 8_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that the corpus quality classifier scores below the threshold."""
    return docs.filter(
        train_corpus_quality_model(spark, sf_dir).score() >= KEEP_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Repeated rows are also deduplicated. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars`` if present, keeping every row."""
    redacted = docs.withColumn("text", SecretScanner().redacted("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into pieces of token ``ids``, packed into sequences of at most 2,048 tokens."""
    packed = pack_pieces(tokenize_into_pieces(docs), pieces_per_lot=_PIECES_PER_BATCH)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
