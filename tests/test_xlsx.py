"""Tests for reading cell text from a single XLSX workbook."""

import html
import io
import re
import tracemalloc
import zipfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from leasewatch.sources import workbooks
from leasewatch.sources.xlsx import MISSING_VALUES
from tests.support.workbooks import (
    read_first_tab_rows,
    make_workbook_from_xml,
    make_workbook,
)

SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> a &amp; b </t></si>'
    "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></si>"
    "<si><t>N/A</t></si><si><t/></si>"
)


def read_cell(cell_xml, **options):
    rows = read_first_tab_rows(
        make_workbook_from_xml(f"<row>{cell_xml}</row>", SHARED_STRINGS_XML, **options)
    )
    return rows[0][0] if rows else None


@pytest.mark.parametrize(
    ("cell_xml", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="s"><v>3</v></c>', None),
        ('<c t="inlineStr"><is><t>007</t></is></c>', "007"),
        ('<c t="inlineStr"><is><t>4.0</t></is></c>', "4.0"),
        ('<c t="inlineStr"><is><t>NULL</t></is></c>', None),
        ('<c t="inlineStr"><is><t>NULL </t></is></c>', "NULL "),
        ("<c><v>4.0</v></c>", "4"),
        ("<c><v>1.001E3</v></c>", "1001"),
        ("<c><v>12345678901234567891</v></c>", "12345678901234567891"),
        ("<c><v>419.750</v></c>", "419.750"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="str"><f>A2</f><v>M01</v></c>', "M01"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="d"><v>2024-06-15T10:00:00</v></c>', "15/06/2024"),
        ('<c s="1"/>', None),
    ],
)
def test_cell_text(cell_xml, text):
    assert read_cell(cell_xml) == text


@pytest.mark.parametrize(
    ("number_format", "text"),
    [
        (14, "15/06/2024"),
        (22, "15/06/2024"),
        ("DD/MM/YYYY hh:mm", "15/06/2024"),
        ("[$-40C]mmmm;@", "15/06/2024"),
        (4, "45458.75"),
        ('0.00 "days"', "45458.75"),
        ("[Red]0.0\\ \\m", "45458.75"),
        ("[h]:mm", "45458.75"),
    ],
)
def test_only_date_formatted_numbers_are_parsed_as_dates(number_format, text):
    assert (
        read_cell('<c s="1"><v>45458.75</v></c>', number_format=number_format) == text
    )


@pytest.mark.parametrize(
    ("serial", "from_1904", "text"),
    [
        (43996, True, "15/06/2024"),
        (59, False, "28/02/1900"),
        (61, False, "01/03/1900"),
        (2958465, False, "31/12/9999"),
        (2958466, False, "2958466"),
    ],
)
def test_date_systems(serial, from_1904, text):
    assert (
        read_cell(
            f'<c s="1"><v>{serial}</v></c>', number_format=14, from_1904=from_1904
        )
        == text
    )


def test_sparse_sheet_preserves_row_and_column_positions():
    rows_xml = (
        '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="F3" t="e"><v>#N/A</v></c></row>'
        '<row><c r="AA4"><v>3</v></c></row><row r="9"><c r="A9"/></row>'
    )
    assert read_first_tab_rows(make_workbook_from_xml(rows_xml)) == {
        2: [None, "1", "2"],
        3: [None] * 26 + ["3"],
    }


def test_empty_first_sheet_is_readable():
    assert read_first_tab_rows(make_workbook([])) == {}


def extract_cells_with_regex(archive):
    """Parse cells with regexes as a reference reader. Supports only the sample workbooks' format."""

    def read_part(name):
        return archive.read(name).decode() if name in archive.namelist() else ""

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    workbook_xml = read_part("xl/workbook.xml")
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    shared_strings = re.findall("(?s)<si>(.*?)</si>", read_part("xl/sharedStrings.xml"))
    first_sheet_id = re.search('sheetId="([0-9]+)"', workbook_xml)[1]
    sheet_xml = read_part(f"xl/worksheets/sheet{first_sheet_id}.xml")
    for col_letter, row_no, attrs, xml in re.findall(
        '(?s)<c r="(.)([0-9]+)"([^/>]*)>(.*?)</c>', sheet_xml
    ):
        text = extract_text(
            shared_strings[int(extract_text(xml))] if attrs == ' t="s"' else xml
        )
        if attrs in (' s="1"', ' s="2"'):
            text = f"{epoch + timedelta(float(text)):%d/%m/%Y}"
        elif " t=" not in attrs:
            text = text.removesuffix(".0")
        if attrs != ' t="e"' and text not in MISSING_VALUES:
            yield int(row_no) - 1, ord(col_letter) - ord("A"), text


def test_sample_workbooks_match_reference_reader(data_dir):
    contents = pq.read_table(f"{data_dir}/inbox_files.parquet")["content"].to_pylist()
    readable_contents = [
        content for content in contents if zipfile.is_zipfile(io.BytesIO(content))
    ]
    assert readable_contents
    for content in readable_contents:
        cells = [
            (row_no, col_index, text)
            for row_no, row in read_first_tab_rows(content).items()
            for col_index, text in enumerate(row)
            if text is not None
        ]
        assert cells == list(
            extract_cells_with_regex(zipfile.ZipFile(io.BytesIO(content)))
        )


def decode_status_rows(rows_xml):
    return workbooks.decode_file(
        {"kind": "status", "content": make_workbook_from_xml(rows_xml)}
    )


def test_decoding_many_max_width_rows_uses_bounded_memory():
    rows = decode_status_rows('<row><c r="XFD1"><v>7</v></c></row>' * 3000)
    tracemalloc.start()
    try:
        assert next(rows)["error"] is None
        row_summaries = [
            (row["row_no"], len(row["cells"]), row["cells"][-1]) for row in rows
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_summaries == [(row_no, 16_384, "7") for row_no in range(3000)]
    assert peak_bytes < 5_000_000


@pytest.mark.parametrize("cells_in_memory", [50, 10**6])
def test_sheet_decoding_is_all_or_nothing_regardless_of_buffer_size(
    monkeypatch, cells_in_memory
):
    monkeypatch.setattr(workbooks, "_CELLS_IN_MEMORY", cells_in_memory)
    rows_xml = "".join(f"<row><c><v>{number}</v></c></row>" for number in range(2000))
    assert [row["cells"] for row in list(decode_status_rows(rows_xml))[1:]] == [
        [str(n)] for n in range(2000)
    ]
    # Simulate corruption at the end of the sheet: an unclosed row and a duplicate row number.
    for malformed_xml in ("<row>", '<row r="1"><c><v>1</v></c></row>'):
        (file_record,) = decode_status_rows(rows_xml + malformed_xml)
        assert file_record["error"]
