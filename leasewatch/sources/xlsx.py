"""Read the cells of an XLSX workbook's first worksheet as text. Runs inside decoding tasks."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Cell values that are treated as null.
MISSING_VALUES = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "n/a",
        "nan",
        "null",
    ]
)

# Built-in date format IDs and the maximum number of columns per sheet (ECMA-376).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)
_MAX_COLUMNS = 16_384

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')


def iter_sparse_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row index, {column index: text})`` for each non-empty row, with zero-based indexes.

    Zip and XML reader errors propagate during iteration if the workbook is incomplete.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, cell_reader = _open_first_tab(archive)
        row_no, seen = 0, set()
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            if sparse_row := cell_reader.row_texts(row):
                if row_no in seen:
                    raise ValueError(f"row {row_no} occurs twice")
                seen.add(row_no)
                yield row_no - 1, sparse_row


def to_dense_row(sparse_row: dict[int, str]) -> list[str | None]:
    """Expand a sparse row into a list from column A to its last value, filling gaps with None."""
    cells = [None] * (max(sparse_row) + 1)
    for column, text in sparse_row.items():
        cells[column] = text
    return cells


@dataclass(frozen=True)
class _CellReader:
    shared_strings: list[str]
    date_styles: set[int]
    counts_from_1904: bool

    def row_texts(self, row: Element) -> dict[int, str]:
        sparse_row = {}
        column = -1
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(f"{namespace}c"):
            cell_ref = cell.get("r")
            column = (
                _parse_column_index(cell_ref.rstrip(digits)) if cell_ref else column + 1
            )
            if (text := self._text(cell, namespace)) not in MISSING_VALUES:
                sparse_row[column] = text
        return sparse_row

    def _text(self, cell: Element, namespace: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        value = cell.findtext(f"{namespace}v")
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self.shared_strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return (
                _format_date(date.fromisoformat(value[:10]))
                if "-" in value[:5]
                else value
            )
        if cell_type != "n" or not math.isfinite(float(value)):
            return value
        if int(cell.get("s", 0)) in self.date_styles:
            return self._serial_date_text(value)
        return _format_number(value)

    def _serial_date_text(self, value: str) -> str:
        days = math.floor(float(value))
        if self.counts_from_1904:
            epoch = date(1904, 1, 1)
        else:
            # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = date(1899, 12, 31) if 0 < days < 60 else date(1899, 12, 30)
        try:
            return _format_date(epoch + timedelta(days))
        except OverflowError:
            return _format_number(value)


def _open_first_tab(archive: zipfile.ZipFile) -> tuple[str, _CellReader]:
    workbook_part = dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    relationships = _read_relationships(archive, workbook_part)
    sheets = (
        relationships[value]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    )
    sheet_part = next((part for kind, part in sheets if kind == "worksheet"), None)
    if sheet_part is None:
        raise ValueError("the workbook has no worksheet")

    parts = {
        kind: part
        for kind, part in relationships.values()
        if part in archive.namelist()
    }
    strings = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    return sheet_part, _CellReader(
        [_parse_rich_text(item) for item in strings],
        (
            _parse_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        ),
        any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        ),
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in ElementTree.fromstring(archive.read(rels_path))
    }


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Yield elements with tag ``name``, parsing incrementally to avoid loading the whole part."""
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_date_styles(styles_xml: bytes) -> set[int]:
    styles = ElementTree.fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            _FORMAT_LITERALS.sub("", num_format.get("formatCode", "").lower())
        )
        has_month = "m" in letters and letters.isdisjoint("hs")
        is_date_format[int(num_format.get("numFmtId"))] = (
            has_month or not letters.isdisjoint("dy")
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_rich_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic runs."""
    text_tag = item.tag[:-2] + "t"
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    return "".join(text.text or "" for run in runs for text in run.iter(text_tag))


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"{letters!r} names no column")
    return number - 1


def _format_number(value: str) -> str:
    number = Decimal(value)
    return str(int(number)) if number == number.to_integral_value() else value


def _format_date(day: date) -> str:
    return f"{day.day:02}/{day.month:02}/{day.year:04}"
