"""Golden dataset: one synthetic portfolio that exercises every rule, with hand-computed results."""

from datetime import date

from tests.support.rows import address_cells, status_cells

AS_OF = date(2024, 6, 15)

ADDRESS_SHEET = [
    address_cells(),
    address_cells(None, "ORPHAN LINE"),
    address_cells("Indicatif", "Entré le"),
    address_cells("M01", "12 rue des Lilas"),
    address_cells(None, "75011 Paris"),
    address_cells("M02", "3 avenue Foch"),
    address_cells("M03", "8 quai Vert"),
    address_cells("M04", "1 place du Marché"),
    address_cells("M05", "2 place du Marché"),
    address_cells("M06", "3 place du Marché"),
    address_cells("M07", "5 rue Haute"),
    address_cells("Indicatif", "Entré le 01/01/2020"),
    address_cells(None, "44000 Nantes"),
    address_cells("M08", "9 rue Ernest Renan"),  # contains "nan"
    address_cells(None, "92130 Issy"),
    address_cells("M09", "Bât <A> & B"),
    address_cells("M10", "4 rue Basse"),
    address_cells("M01", "Cave 2"),  # duplicate key
    address_cells("M99", "7 rue Seule"),
    address_cells("M12"),  # key-only row
    address_cells(None, "6 rue Neuve"),
]

STATUS_SHEET = [
    status_cells("Situation"),
    status_cells("M01", None, "B", "13/02/2025"),  # notice date is AS_OF
    status_cells(None, "TENANT A"),
    status_cells(
        "M02", "TENANT B", "C", "14/02/2025"
    ),  # notice date is the day after AS_OF
    status_cells("M03", "TENANT C", "3", "15/06/2024"),  # ends on AS_OF
    status_cells(
        "M04", "TENANT D", "4", "15/12/2021"
    ),  # commercial, notice date is AS_OF
    status_cells(
        "M05", "TENANT E", "4", "16/12/2021"
    ),  # notice date is the day after AS_OF
    status_cells("M06", "TENANT F", "4", "15/06/2024"),  # commercial, ends on AS_OF
    status_cells(
        "M07", None, "0", "1/3/2020"
    ),  # tenant is backfilled from the next lease
    status_cells("M08", "TENANT H", "G", "01/07/2024"),
    status_cells("M09", "TENANT I", "Z", "02/07/2024"),
    status_cells("M11", "TENANT K", "B", "03/07/2024"),  # has no address
    status_cells("M12", "TENANT L", "H", "05/07/2024"),
    status_cells("M01", "TENANT M", "A", "31/12/2023"),
    status_cells(
        None, None, "B", "not a date"
    ),  # invalid date is ignored on a row with no key
    status_cells("M10", None, None, "06/07/2024"),
]

LILAS_ADDRESS = "12 rue des Lilas 75011 Paris Cave 2"
HAUTE_ADDRESS = "5 rue Haute 44000 Nantes 92130 Issy"

# In report order, under the default rules.
EXPECTED_BACKLOG = [
    ("M01", "B Bail Loi 06.07.89 3 ans", "TENANT A", LILAS_ADDRESS, date(2025, 2, 13)),
    ("M10", "nan", None, "4 rue Basse", date(2024, 7, 6)),
    ("M09", "Z", "TENANT I", "Bât <A> & B", date(2024, 7, 2)),
    ("M03", "3 Meublé", "TENANT C", "8 quai Vert", date(2024, 6, 15)),
    ("M01", "A Bail Mehaignerie 6 ans", "TENANT M", LILAS_ADDRESS, date(2023, 12, 31)),
    ("M04", "4 Commercial", "TENANT D", "1 place du Marché", date(2021, 12, 15)),
    ("M07", "0 Code Civil ICC", "TENANT H", HAUTE_ADDRESS, date(2020, 3, 1)),
]
