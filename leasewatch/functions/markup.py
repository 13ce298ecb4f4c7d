"""Column expressions that render HTML fragments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replace the ampersand first to avoid double-escaping the other entities.
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column, null_as: str = "NaN") -> Column:
    """Escape text for use as HTML element content, replacing null with ``null_as``."""
    for character, entity in _ENTITIES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(null_as))


def table_row(cells: Column) -> Column:
    """Render an HTML table row from an array of escaped cells."""
    return F.concat(
        F.lit("<tr><td>"), F.array_join(cells, "</td><td>"), F.lit("</td></tr>")
    )
