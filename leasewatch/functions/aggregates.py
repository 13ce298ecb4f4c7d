"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_ordered(text: Column, order_by: str, separator: str = "") -> Column:
    """Concatenate a group's non-null strings sorted by ``order_by``, keeping duplicates."""
    entries = F.collect_list(F.struct(order_by, text.alias("text")))
    return F.array_join(F.sort_array(entries)["text"], separator)
