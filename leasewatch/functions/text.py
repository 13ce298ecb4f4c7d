"""Text cleaning and normalization for report cells."""

import json
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell(index: int | Column) -> Column:
    """Return a sheet row's cell at a zero-based index, or null if out of bounds."""
    return F.get("cells", index)


def cast_to_text(value: Column, null_as: str | None) -> Column:
    """Cast a value to string, replacing null with ``null_as``."""
    return F.coalesce(value.cast("string"), F.lit(null_as))


def first_marker(text: Column, markers: Sequence[str]) -> Column:
    """Return the first of ``markers`` found in the text (case-sensitive), or null if none match."""
    matches = [F.when(text.contains(marker), marker) for marker in markers]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def null_if_matches(text: Column, markers: Sequence[str]) -> Column:
    """Return null if the text contains any of ``markers``, otherwise the text."""
    return F.when(first_marker(text, markers).isNull(), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def name_key(name: Column) -> Column:
    """Normalize the case and spacing of a tenant name, returning null if it is blank."""
    normalized = F.trim(F.regexp_replace(F.lower(name), r"[ \xA0]+", " "))
    return F.when(name.rlike(r"[^ \xA0]"), normalized)


def loose_key(mandate_id: Column) -> Column:
    """Normalize a manually entered mandate id: uppercase it and strip spaces and leading zeros."""
    return F.regexp_replace(ascii_upper(F.replace(mandate_id, F.lit(" "))), r"\A0+", "")


def normalize_email(recipient: Column) -> Column:
    """Trim and ASCII-lowercase an email address for matching; null or blank becomes ``(none)``."""
    return F.coalesce(
        F.nullif(ascii_lower(F.trim(recipient)), F.lit("")), F.lit("(none)")
    )


def normalize_alphanumeric(text: Column) -> Column:
    """Keep only ASCII letters and digits, and lowercase the result."""
    return ascii_lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def map_values(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no exact match."""
    map_col = F.from_json(F.lit(json.dumps(mapping)), "map<string, string>")
    return F.try_element_at(map_col, key)
