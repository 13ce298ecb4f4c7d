"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.llm.tables import SCHEMAS
from tests.support.rows import make_arrow_table, make_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "score spans start end length piece sequence_id offset node bucket digest class_id lot shard "
    "doc data anchor item item_id passage quality pool rank query_id is_query places copy held_out"
).split()


def words(seed: object, num_words: int) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int = 80) -> str:
    return " ".join(words(seed, num_words))


# Null IDs and texts, blank and punctuation-only texts, Unicode, duplicates and a very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "?! ..."),
    (904, "Été 東京 𠮷 İ e\u0301 \x00 🙂"),
    (905, make_text("repeated")),
    (905, make_text("repeated")),
    (None, make_text("anonymous")),
    (906, make_text("long", 60_000)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in _CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ``doc_id``, ``text`` and optional ``lang``."""
    return with_clashing_columns(
        make_df(spark, SCHEMAS["documents"], rows).repartition(3)
    )


def write_corpus(corpus_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to ``corpus_dir``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[\w\u0300-\u036f]+", (text or "").lower())
