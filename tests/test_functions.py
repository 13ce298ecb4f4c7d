"""Edge-case tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F

from leasewatch.functions import dates, markup, postal, text
from leasewatch.functions.notice import type_label
from leasewatch.rules import DEFAULT_RULES
from leasewatch.sources.discovery import match_report_kinds
from tests.support.compare import collect_rows
from tests.support.rows import make_df, utc


def assert_column_results(spark, column_fn, cases, schema="value string"):
    df = make_df(spark, schema, [(value,) for value in cases])
    assert dict(collect_rows(df.select("*", column_fn(F.col(df.columns[0]))))) == cases


def test_parse_date_strict_requires_exact_valid_day_month_year(spark):
    invalid = [
        "31/02/2024",
        "Fin Bail",
        "1/3/20",
        "1/3/2020 ",
        "1/3/2020\n",
        "01/01/0000",
        None,
    ]
    valid = {
        "01/03/2020": date(2020, 3, 1),
        "1/3/2020": date(2020, 3, 1),
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    }
    assert_column_results(
        spark, dates.parse_date_strict, {**dict.fromkeys(invalid), **valid}
    )


def test_parse_date_lenient_accepts_surrounding_spaces_and_iso_format(spark):
    valid = dict.fromkeys(
        [" 1/3/2020  ", "2020-03-01", " 2020-03-01"], date(2020, 3, 1)
    )
    invalid = dict.fromkeys(
        ["junk", "2020-3-1", "2020", "01.03.2020", "\t1/3/2020", "2023-02-29"]
    )
    assert_column_results(spark, dates.parse_date_lenient, {**valid, **invalid})


def test_utc_date_uses_utc_day_boundaries(spark):
    cases = {
        utc("2024-06-14 23:59:59.999999"): date(2024, 6, 14),
        utc("2024-06-15 00:00"): date(2024, 6, 15),
        utc("1969-12-31 23:59:59.500000"): date(1969, 12, 31),
    }
    assert_column_results(spark, dates.utc_date, cases, "value timestamp")


def test_month_start_from_rounds_up_to_first_of_month(spark):
    cases = {date(2024, 2, 1): date(2024, 2, 1), date(2024, 2, 2): date(2024, 3, 1)}
    assert_column_results(spark, dates.month_start_from, cases, "value date")


def test_type_label_requires_exact_code_match(spark):
    cases = {"4": "4 Commercial", "b": "b", "44": "44", "4 ": "4 ", "": "", None: None}
    assert_column_results(
        spark, lambda _: type_label(DEFAULT_RULES), cases, "type_code string"
    )


def test_cell_containing_marker_becomes_null(spark):
    cases = {"Perpignan": None, "Nantes": "Nantes", "Entré le 1/1/2020": None, "": ""}
    assert_column_results(
        spark, lambda value: text.null_if_matches(value, DEFAULT_RULES.markers), cases
    )


def test_name_keys_ignore_case_and_spacing_only(spark):
    cases = {" ÉVA\xa0 Roux ": "éva roux", "a\tb": "a\tb", " \xa0": None, None: None}
    assert_column_results(spark, text.name_key, cases)


def test_loose_keys_ignore_spaces_ascii_case_and_leading_zeros(spark):
    assert_column_results(
        spark, text.loose_key, {" 0 0m10": "M10", "é1": "é1", "000": ""}
    )


def test_text_is_escaped_once(spark):
    cases = {'<a> & "b"': '&lt;a&gt; &amp; "b"', "&lt;": "&amp;lt;", None: "NaN"}
    assert_column_results(spark, markup.escape, cases)


def test_last_postcode_matches_exactly_five_digits(spark):
    assert_column_results(
        spark, postal.last_postcode, {"75011 x 01000y 123456": "01000", "1234": None}
    )


def test_report_kinds_match_on_file_name_only(spark):
    cases = {
        "/a/ADRESSES.XLSX": ("address",),
        "/a/_situation et adresses.xlsx": ("address", "status"),
        "/adresse/budget.xlsx": (),
        "/a/~$situation.xlsx": (),
        "/a/._situation.xlsx": (),
        "/a/situation.xlsx.bak": (),
        "/a/adreſſe.xlsx": (),
    }
    assert_column_results(spark, lambda _: match_report_kinds(), cases, "path string")
