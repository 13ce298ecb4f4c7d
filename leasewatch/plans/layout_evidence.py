"""Infer candidate column positions from the cell values in each portfolio's reports.

No positions or header names are assumed. Cells are classified by pattern, the matches are counted
per portfolio and position, and each role is assigned to the highest-scoring positions:

* end date: the date column with the latest mean date, which distinguishes it from the start date;
* address: the column with the most lines that start with a number;
* keys: the columns whose values occur in both reports, falling back to the most key-like columns;
* type: the column of known codes, favouring letter codes because lot numbers are also digits;
* tenant: the column with the most distinct names. Owner names repeat across leases and never
  appear on the continuation lines below a lease.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.dates import parse_date_lenient
from leasewatch.operators.blocks import get_block_size
from leasewatch.operators.partitioning import repartition_by_load
from leasewatch.plans.profiling import explode_non_null_cells
from leasewatch.sources.sheets import Sheets

# Cell text patterns. A name has two capitalised words, which is rare in titles. An identifier has a
# digit and is not an amount; a leading zero or non-digit marks it as distinct from a count or rent.
_IDENTIFIER_PATTERN = r"\A(?![0-9]+[.,][0-9]{1,2}\z)[\p{L}_.-]*+[0-9][\p{L}0-9_.-]*+\z"
_LEADING_ZERO_OR_NON_DIGIT_PATTERN = r"\A0[0-9]|[^0-9]"
_NAME_PATTERN = r"\A\p{Lu}[^0-9]*?[ \xA0]\p{Lu}"
_ADDRESS_LINE_PATTERN = r"\A[0-9]++,? +\p{L}"

# A lease line has a key, a date and other fields; an indexation line has only a label and a date.
_MIN_CELLS_PER_LEASE = 3

# Cells expand to 20x their shuffle size during aggregation, so tasks are sized by row count.
_ROWS_PER_WORK_UNIT = 20_000
_WORK_UNITS_PER_TASK = 10


def find_role_candidates(sheets: Sheets) -> DataFrame:
    """Return the top-scoring positions for each portfolio and role, most likely first.

    No candidates means the sheet has no evidence for the role; several means it is ambiguous. The
    result also includes the row number of each report's first record.
    """
    status = F.col("status")
    address = F.col("address")
    first_lease_row = F.array_min(status.first_record)
    date_columns = F.filter(
        status, lambda column: 2 * column.dates >= F.array_max(status.dates)
    )
    non_key_columns = F.filter(
        status, lambda column: F.array(column.cell_no) != F.col("status_keys")
    )
    name_columns = F.filter(status, lambda column: column.last_name >= first_lease_row)
    profiles = _profile_columns(sheets).withColumn(
        "status_keys", _top_scoring_positions(status, _score_key_column)
    )
    return profiles.select(
        "portfolio_id",
        F.col("status_keys").alias("status_key_cell"),
        _top_scoring_positions(name_columns, _score_tenant_column).alias("tenant_cell"),
        _top_scoring_positions(non_key_columns, _score_type_column).alias("type_cell"),
        _top_scoring_positions(date_columns, lambda column: [column.mean_day]).alias(
            "end_date_cell"
        ),
        _top_scoring_positions(address, _score_key_column).alias("address_key_cell"),
        _top_scoring_positions(
            address, lambda column: [F.nullifzero(column.addresses)]
        ).alias("address_cell"),
        first_lease_row.alias("first_status_record"),
        F.array_min(address.first_record).alias("first_address_record"),
    )


def _score_key_column(column: Column) -> list[Column]:
    primary_score = F.when(
        column.ids > 0, F.struct(column.shared_ids, column.marked_ids)
    )
    return [primary_score, column.shared_uses, column.ids - column.ones, column.ascends]


def _score_tenant_column(column: Column) -> list[Column]:
    return [F.nullifzero(column.names + column.names_below)]


def _score_type_column(column: Column) -> list[Column]:
    non_lot_code_count = column.codes - column.ones
    return [F.when(non_lot_code_count > 0, column.letter_codes), non_lot_code_count]


def _top_scoring_positions(
    columns: Column, score_fn: Callable[[Column], list[Column]]
) -> Column:
    """Return the positions tied for the highest primary score, ignoring nulls (no evidence).

    ``score_fn`` returns the primary score, then tie-breakers that only affect the order of the
    result. Any remaining ties are ordered left to right.
    """

    def score_column(column: Column) -> Column:
        primary_score, *tie_breakers = score_fn(column)
        return F.struct(
            primary_score.alias("proof"), *tie_breakers, -column.cell_no, column.cell_no
        )

    ranked = F.sort_array(F.transform(columns, score_column), asc=False)
    return F.filter(
        ranked, lambda column: column.proof == F.get(ranked, 0).proof
    ).cell_no


def _profile_columns(sheets: Sheets) -> DataFrame:
    """Compute column statistics for each portfolio's ``status`` and ``address`` reports."""
    text = F.col("cell_text")
    occurrences = F.col("uses")
    is_status = F.col("kind") == "status"
    epoch_day = F.when(
        is_status & (occurrences > 0), F.unix_date(parse_date_lenient(text))
    )
    is_id = (occurrences > 0) & text.rlike(_IDENTIFIER_PATTERN) & F.col("day").isNull()
    # Each value has one row per position here, so the sheet width bounds the window partition size.
    id_kinds = F.collect_set(F.when(F.col("is_id"), F.col("kind")))
    in_both_reports = (
        F.size(id_kinds.over(Window.partitionBy("portfolio_id", "lane", "cell_text")))
        > 1
    )
    text_counts = (
        _count_cell_texts(sheets)
        .withColumn("day", epoch_day)
        .withColumn("is_id", is_id)
    )
    text_counts = text_counts.withColumn("is_shared", F.col("is_id") & in_both_reports)

    def sum_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    codes = sheets.rules.type_codes
    is_date = F.col("day").isNotNull()
    is_name = text.rlike(_NAME_PATTERN)
    is_address = ~is_status & text.rlike(_ADDRESS_LINE_PATTERN)
    first_row = F.col("first_row")
    id_row = F.when(F.col("is_id"), first_row)
    id_sort_key = F.when(F.col("is_id"), F.struct(F.length(text), text))
    min_max_id_rows = F.array(
        F.min_by(id_row, id_sort_key), F.max_by(id_row, id_sort_key)
    )
    column_stats = text_counts.groupBy("portfolio_id", "kind", "cell_no").agg(
        sum_occurrences(is_date).alias("dates"),
        F.try_divide(F.sum(F.col("day") * occurrences), sum_occurrences(is_date)).alias(
            "mean_day"
        ),
        sum_occurrences(text.isin(codes)).alias("codes"),
        sum_occurrences(text.isin([code for code in codes if code.isalpha()])).alias(
            "letter_codes"
        ),
        sum_occurrences(text == "1").alias("ones"),
        sum_occurrences(F.col("is_id")).alias("ids"),
        sum_occurrences(
            F.col("is_id") & text.rlike(_LEADING_ZERO_OR_NON_DIGIT_PATTERN)
        ).alias("marked_ids"),
        F.count_if("is_shared").alias("shared_ids"),
        sum_occurrences(F.col("is_shared")).alias("shared_uses"),
        (min_max_id_rows == F.array(F.min(id_row), F.max(id_row))).alias("ascends"),
        F.count_if(is_name).alias("names"),
        F.count_if(is_name & F.col("stands_below")).alias("names_below"),
        F.max(F.when(is_name, first_row)).alias("last_name"),
        sum_occurrences(is_address).alias("addresses"),
        F.min(F.when(is_date | is_address, first_row)).alias("first_record"),
    )
    profile = F.struct(*column_stats.columns[2:])
    return column_stats.groupBy("portfolio_id").agg(
        F.sort_array(F.collect_list(F.when(is_status, profile))).alias("status"),
        F.sort_array(F.collect_list(F.when(~is_status, profile))).alias("address"),
    )


def _count_cell_texts(sheets: Sheets) -> DataFrame:
    """Count each informative value per position; ``uses`` covers only lease lines and address rows.

    Cells are shuffled once, by portfolio and salt (``lane``). Equal values get the same salt, and
    only long sheets are salted, so most positions are fully aggregated within a single task.
    """
    has_enough_cells = F.size(F.array_compact("cells")) >= _MIN_CELLS_PER_LEASE
    has_date = F.exists("cells", lambda text: parse_date_lenient(text).isNotNull())
    should_count = (F.col("kind") == "address") | (has_enough_cells & has_date)
    rows = sheets.all_rows().join(
        F.broadcast(_compute_salt_counts(sheets)), "portfolio_id", "left"
    )
    cells = explode_non_null_cells(rows.withColumn("counts", should_count)).filter(
        _is_informative_cell(sheets)
    )
    salt = F.pmod(F.xxhash64("cell_text"), F.coalesce("lanes", F.lit(1))).alias("lane")
    cells = cells.select(
        "portfolio_id", "row_no", salt, "kind", "counts", "cell_no", "cell_text"
    )
    work_units = ceil(sheets.all_rows().count() / _ROWS_PER_WORK_UNIT)
    return (
        repartition_by_load(
            cells, work_units, _WORK_UNITS_PER_TASK, "portfolio_id", "lane"
        )
        .groupBy("portfolio_id", "lane", "kind", "cell_no", "cell_text")
        .agg(
            F.count_if("counts").alias("uses"),
            F.bool_or(~F.col("counts")).alias("stands_below"),
            F.min("row_no").alias("first_row"),
        )
    )


def _is_informative_cell(sheets: Sheets) -> Column:
    """Check whether a cell looks like a type code, identifier, name, address line or date."""
    text = F.col("cell_text")
    matches_pattern = text.rlike(
        "|".join([_IDENTIFIER_PATTERN, _NAME_PATTERN, _ADDRESS_LINE_PATTERN])
    )
    return (
        text.isin(sheets.rules.type_codes)
        | matches_pattern
        | parse_date_lenient(text).isNotNull()
    )


def _compute_salt_counts(sheets: Sheets) -> DataFrame:
    """Allocate one salt per block to portfolios with at least a full block beyond their first."""
    rows = sheets.all_rows()
    block_size = get_block_size(rows)
    salt_count = (F.floor(F.count("*") / block_size) + 1).alias("lanes")
    overflow_rows = rows.filter(F.col("row_no") >= block_size)
    return (
        overflow_rows.groupBy("portfolio_id").agg(salt_count).filter(F.col("lanes") > 1)
    )
