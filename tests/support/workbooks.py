"""Helpers for building small XLSX workbooks and reading them into memory."""

import io
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from leasewatch.sources.xlsx import to_dense_row, iter_sparse_rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def read_first_tab_rows(content: bytes) -> dict[int, list[str | None]]:
    """Return the first tab's non-empty rows, keyed by zero-based row number."""
    return {
        row_no: to_dense_row(sparse_row)
        for row_no, sparse_row in iter_sparse_rows(content)
    }


def make_workbook(rows: Sequence[Sequence[str | None]]) -> bytes:
    """Build a workbook whose first tab contains ``rows`` as inline strings."""
    return make_workbook_from_xml(
        "".join(
            f'<row r="{row_no}">'
            + "".join(
                f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
                for letter, text in zip(ascii_uppercase, cells)
                if text is not None
            )
            + "</row>"
            for row_no, cells in enumerate(rows, start=1)
        )
    )


def make_workbook_from_xml(
    rows_xml: str,
    strings_xml: str = "",
    number_format: int | str = 0,
    from_1904: bool = False,
) -> bytes:
    """Build a workbook from raw XML, assigning ``number_format`` to cell style 1.

    The first tab is stored in ``sheet2.xml``. Readers must ignore the tab in ``sheet1.xml``.
    """
    is_custom = isinstance(number_format, str)
    format_xml = (
        f'<numFmt numFmtId="164" formatCode={quoteattr(number_format)}/>'
        if is_custom
        else ""
    )
    ignored_rows_xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>draft</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ]
        ),
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{OFFICE_RELATIONSHIPS_URI}"><workbookPr date1904="{from_1904:d}"/><sheets>'
            '<sheet name="A" sheetId="2" r:id="link1"/><sheet name="B" sheetId="1" r:id="link0"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": _worksheet_xml(ignored_rows_xml),
        "xl/worksheets/sheet2.xml": _worksheet_xml(rows_xml),
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{strings_xml}</sst>",
        "xl/styles.xml": (
            f'<styleSheet {MAIN_XMLNS}><numFmts>{format_xml}</numFmts><cellXfs><xf numFmtId="0"/>'
            f'<xf numFmtId="{164 if is_custom else number_format}"/></cellXfs></styleSheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _worksheet_xml(rows_xml: str) -> str:
    return f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="link{index}" Type="{OFFICE_RELATIONSHIPS_URI}/{kind}" Target="{target}"/>'
        for index, (kind, target) in enumerate(targets)
    )
    return f"<Relationships {PACKAGE_XMLNS}>{relationships}</Relationships>"
