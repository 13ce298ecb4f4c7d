"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.llm.contamination import find_contamination
from leasewatch.llm.cross_entropy import cross_entropy_difference
from leasewatch.llm.language import fit_language_model
from leasewatch.llm.near_duplicates import find_duplicate_clusters
from leasewatch.llm.neighbours import nearest_neighbours
from leasewatch.llm.packing import pack_pieces, tokenize_into_pieces
from leasewatch.llm.personal_data import fit_tagger
from leasewatch.llm.personal_data_examples import generate_examples
from leasewatch.llm.quality import KEEP_THRESHOLD, QualityModel, fit_quality_model
from leasewatch.llm.repeats import remove_repeats
from leasewatch.llm.secret_scan import SecretScanner
from leasewatch.llm.spans import build_span_report
from leasewatch.llm.tables import read_documents, read_table


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality; lower scores mean more similar."""
    positive_labels = read_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return cross_entropy_difference(read_documents(spark, data_dir), positive_labels)


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact- or near-duplicate cluster, keyed by its minimum ``doc_id``."""
    return find_duplicate_clusters(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report email and IP addresses, card and phone numbers, and other PII in each document."""
    tagger = fit_tagger(generate_examples(spark))
    return build_span_report(
        tagger.scan(read_documents(spark, data_dir)), tagger.patterns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited benchmark item, with the match locations."""
    docs = read_documents(spark, data_dir)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential assignments, access keys and high-entropy strings in each document."""
    scanner = SecretScanner()
    return build_span_report(
        scanner.scan(read_documents(spark, data_dir)), scanner.patterns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report each document's removal stats and output hash."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. The 20% ``held_out`` labels are not used."""
    scored = read_documents(spark, data_dir).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        train_corpus_quality_model(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and spans. Training excludes the 25% ``held_out`` fold."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


QUERIES = (
    cross_entropy_scores,
    hilbert_neighbours,
    near_duplicates,
    personal_data,
    packed_sequences,
    benchmark_leaks,
    secrets,
    repeated_passages,
    quality_scores,
    languages,
)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the corpus quality classifier, excluding labels in the 20% held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality_model(read_documents(spark, data_dir), train_labels)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
