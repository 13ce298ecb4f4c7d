"""Generate synthetic input tables by sampling edge-case and deliberately corrupt values."""

import random
from datetime import timedelta

from tests.support.rows import address_cells, make_cells, status_cells, utc
from tests.support.workbooks import make_workbook

PORTFOLIO_IDS = [-7, 0, *range(1, 13), 2**40]
MANDATE_KEYS = [
    "M1",
    "m1",
    "M 1",
    "001",
    "1",
    "0",
    "",
    " ",
    "nan",
    "Renan",
    "é:1",
    "𝒳",
    "￮",
    "M2",
    "M3",
]
TENANTS = [
    *(
        "ANNA ROUX",
        "anna  roux ",
        "ANNA\xa0ROUS",
        "ANNE ROUS",
        "ANNE ROUSE",
        "Ève",
        "Ève",
    ),
    *(
        "A & <B>",
        "&amp;",
        "",
        " ",
        "\xa0",
        "茶屋",
        "茶𠮷",
        "茶",
        "a\tb",
        "two\nlines",
        "100%s",
    ),
]
TYPE_CODES = [
    "4",
    "4",
    "4",
    "B",
    "B",
    "0",
    "3",
    "H",
    "b",
    "44",
    "4.0",
    "4 ",
    "",
    "nan",
    None,
]
VALID_END_DATES = [
    *(
        "15/06/2024",
        "15/6/2024",
        "14/06/2024",
        "16/06/2024",
        "13/02/2025",
        "14/02/2025",
    ),
    *(
        "15/12/2021",
        "16/12/2021",
        "1/6/2024",
        "30/01/2025",
        "1/5/2024",
        "30/12/2024",
        "31/10/2024",
    ),
    *(
        "29/02/2024",
        "31/08/2021",
        "31/12/2099",
        "10/10/1582",
        "01/01/0900",
        "14/06/2025",
    ),
]
INVALID_END_DATES = [
    *(
        "31/02/2024",
        "29/02/2023",
        "01/01/0000",
        "1/1/24",
        "2024-06-15",
        " 15/06/2024",
        "",
    ),
    *("٣/٣/٢٠٢٤", "15/06/2024\n", "001/1/2024", "0000-01-01", "2024-6-1"),
    *("2023-02-29", "1/1/+2024"),
]
ADDRESS_LINES = [
    *(
        "12 rue Haute",
        "12 rue Haute",
        "75011 Paris",
        "66000 Perpignan",
        "Nantes 123456 01000",
    ),
    *(
        "Entré le",
        "Entré le",
        "x Indicatif nan",
        "",
        " ",
        "a,b",
        "<Hall> & co",
        None,
        None,
    ),
]
FILE_NAMES = [
    *(
        "adresse.xlsx",
        "ADRESSES.XLSX",
        "_situation.xlsx",
        "Situation.xlsx",
        "état tuation.xlsx",
    ),
    *(
        "situation et adresses.xlsx",
        "~$situation.xlsx",
        ".adresse.xlsx",
        "~adresse.xlsx",
    ),
    *(
        "adresse.xlsx.bak",
        "situation.xls",
        "notes.xlsx",
        "a\nadresse.xlsx",
        "adresse.xlsx\n",
    ),
]
EXPORT_TIMES = [
    *(
        "2022-12-31 23:59:59",
        "2023-03-01 00:00",
        "2023-09-30 12:00",
        "2023-10-01 00:00",
    ),
    *("2023-12-31 00:00", "2024-01-01 00:00", "2024-05-20 05:00", "2024-06-01 00:00"),
]
OUTCOMES = ["sent", "sent", "SENT", "failed", None]
DELAYS_SECONDS = [-1.5, 0, 0, 1, 86_400, 86_400.9, 86_401, 90 * 86_400]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "portfolios": [
            _random_portfolio(rng, portfolio_id)
            for portfolio_id in _sample_portfolio_ids(rng)
        ],
        "status_rows": [
            (portfolio_id, row_no, cells)
            for portfolio_id in _sample_portfolio_ids(rng)
            for row_no, cells in _number_rows_with_gaps(rng, _random_status_sheet(rng))
        ],
        "address_rows": [
            (portfolio_id, row_no, cells)
            for portfolio_id in _sample_portfolio_ids(rng)
            for row_no, cells in _number_rows_with_gaps(rng, _random_address_sheet(rng))
        ],
        "folder_files": [
            (f"/adresse-{portfolio_id}/{name}", portfolio_id, 1, _random_timestamp(rng))
            for portfolio_id in _sample_portfolio_ids(rng)
            for name in rng.sample(FILE_NAMES, 5)
        ],
        "inbox_files": [
            (
                f"/inbox-{portfolio_id}/{name}",
                portfolio_id,
                _random_timestamp(rng),
                _random_file_content(rng, name),
            )
            for portfolio_id in _sample_portfolio_ids(rng)
            for name in rng.sample(FILE_NAMES, 6)
        ],
        "export_rows": [
            row
            for portfolio_id in _sample_portfolio_ids(rng)
            for row in _random_exports(rng, portfolio_id)
        ],
        "scheduler_runs": [
            (
                run_id,
                rng.choice(PORTFOLIO_IDS[2:]),
                _random_timestamp(rng),
                _random_timestamp(rng),
                outcome,
            )
            for run_id, outcome in enumerate(rng.choices(OUTCOMES, k=400))
        ],
    }
    for name in ("export_rows", "scheduler_runs"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 4)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _sample_portfolio_ids(rng):
    return rng.sample(PORTFOLIO_IDS, len(PORTFOLIO_IDS) - 2)


def _random_portfolio(rng, portfolio_id):
    recipients = ["a@x.example", " A@X.example ", "É@x.example", "", " ", None]
    return (
        portfolio_id,
        f"/adresse-{portfolio_id}",
        rng.choice(["s@x.example", None]),
        rng.choice(recipients),
    )


def _random_timestamp(rng):
    day = rng.choice(
        ["04-30", "05-01", "05-02", "05-20", "06-01", "06-14", "06-15", "06-16"]
    )
    return utc(f"2024-{day} {rng.choice(['00:00', '05:00', '23:59:59.999999'])}")


def _number_rows_with_gaps(rng, rows):
    row_no = rng.choice([-1, -1, 40])
    for row in rows:
        row_no += rng.choice([1, 1, 1, 1, 2, 3, 30])
        yield row_no, row


def _random_status_lines(rng, count, mandate_ids=MANDATE_KEYS, tenants=TENANTS):
    invalid_rate = rng.choice([0, 0, 0, 0, 0.4])
    tenant_rate = rng.choice([0, 0.1, 0.6, 0.6])
    for _ in range(count):
        mandate_id = rng.choice(mandate_ids) if rng.random() < 0.7 else None
        is_invalid = rng.random() < (0.5 if mandate_id is None else invalid_rate)
        end = rng.choice(
            INVALID_END_DATES if is_invalid else [*VALID_END_DATES, None, None]
        )
        tenant = rng.choice(tenants) if rng.random() < tenant_rate else None
        yield mandate_id, tenant, rng.choice(TYPE_CODES), end


def _random_status_sheet(rng):
    lines = list(
        _random_status_lines(
            rng, rng.choice([1, 5, 40, 150]), rng.sample(MANDATE_KEYS, 9)
        )
    )
    if rng.random() < 0.1:
        return [make_cells(dict(zip((0, 3, 14, 16), line))) for line in lines]
    return [status_cells(*line) + [None] * rng.choice([0, 0, 20]) for line in lines]


def _random_address_sheet(rng):
    mandate_ids = rng.sample(MANDATE_KEYS, 9) + [None] * rng.choice([6, 60])
    width = rng.choice([6] + [9] * 9)
    return [
        address_cells(rng.choice(mandate_ids), rng.choice(ADDRESS_LINES))[:width]
        for _ in range(rng.choice([2, 30, 80]))
    ]


def _random_file_content(rng, file_name):
    sheet = (
        _random_status_sheet(rng)
        if "tuation" in file_name
        else _random_address_sheet(rng)
    )
    content = make_workbook(sheet)
    return rng.choice(
        [content] * 12 + [b"", content[:-30], b"no workbook", b"no workbook"]
    )


def _random_exports(rng, portfolio_id):
    lines = []
    for exported_at in map(utc, sorted(rng.sample(EXPORT_TIMES, rng.randint(1, 8)))):
        retained_lines = [
            line for line in lines if line[3] in VALID_END_DATES and rng.random() < 0.8
        ]
        lines = retained_lines + list(
            _random_status_lines(rng, 6, MANDATE_KEYS[:3], TENANTS[:2])
        )
        sheet = [(None, "ANNA ROUX", None, None)] if rng.random() < 0.15 else lines
        delays = rng.sample(DELAYS_SECONDS, 2)
        for row_no, line in _number_rows_with_gaps(rng, sheet):
            landed_at = exported_at + timedelta(seconds=rng.choice(delays))
            yield portfolio_id, exported_at, row_no, *line, landed_at
