"""Business rule configuration for the reminder.

``DEFAULT_RULES`` reproduce the reminders that property managers already receive, including known
quirks. ``CORRECTED_RULES`` fix the quirks that drop addresses or alerts.
"""

from dataclasses import dataclass
from datetime import date

# Lease types as shown in the reminder. The first character of each label is its code.
TYPE_LABELS = (
    "0 Code Civil ICC",
    "1 Loi Quillot 3 ans",
    "2 Loi Quillot 6 ans",
    "3 Meublé",
    "4 Commercial",
    "5 Professionnel",
    "6 Loi de 48",
    "7 Bail de 6 ans",
    "8 Bail Mehaignerie 3 ans",
    "9 Bail Mehaignerie 8 ans",
    "A Bail Mehaignerie 6 ans",
    "B Bail Loi 06.07.89 3 ans",
    "C Bail Loi 06.07.89 6 ans",
    "D Bail Loi 07.89 3 ans 1/6",
    "E Bail comm. Dg Non Revisable",
    "F Bail SRU",
    "G Bail Derog. (art L.145-5 cc)",
    "H Code Civil IRL",
)

# Strings that identify page headers in the address report.
HEADER_MARKERS = ("Indicatif", "Entré le")

# String representation of a missing cell.
MISSING_TEXT = "nan"

# Sentinel end date that reports use for open-ended leases.
OPEN_END_DATE = date(2099, 12, 31)


@dataclass(frozen=True)
class AddressLayout:
    """Zero-based column positions in the address report."""

    mandate: int = 1
    line: int = 6

    @property
    def width(self) -> int:
        """The minimum number of cells that at least one row must have for the report to be valid."""
        return max(self.mandate, self.line) + 1


@dataclass(frozen=True)
class StatusLayout:
    """Zero-based column positions in the lease status report.

    The reminder requires the first four. The rest are used for rent reports and type prediction.
    """

    mandate: int = 0
    tenant: int = 3
    type_code: int = 17
    end_date: int = 19
    lot: int = 1
    premises: int = 5
    rent: int = 11
    start_date: int = 18

    @property
    def width(self) -> int:
        """The minimum number of cells that at least one row must have for the report to be valid."""
        return max(self.mandate, self.tenant, self.type_code, self.end_date) + 1


@dataclass(frozen=True)
class Rules:
    """Settings that control which leases are reported and how.

    Attributes:
        markers: An address report cell that contains any of these substrings is set to null.
            Including ``nan`` also matches valid lines such as "66000 Perpignan".
        keep_lone_keys: Whether a mandate key on a row without an address line starts a record.
            If not, the following lines are assigned to the previous mandate.
        missing_type: The fill value for a missing lease type code.
        commercial_notice_days: Offset in days from a commercial lease's end date to its notice
            date. It renews tacitly, so notice is due six months before the next three-year term ends.
        standard_notice_days: The same offset for all other leases: eight months before the end date.
        alert_commercial: Whether commercial leases raise daily alerts.
        due_date_format: The end date format in the daily alerts table.
        backlog_date_format: The end date format in the backlog table.
        send_always: Whether a message is sent every day, or only on the first of the month and
            on days with an alert.
    """

    address_layout: AddressLayout = AddressLayout()
    status_layout: StatusLayout = StatusLayout()
    type_labels: tuple[str, ...] = TYPE_LABELS
    markers: tuple[str, ...] = (*HEADER_MARKERS, MISSING_TEXT)
    keep_lone_keys: bool = False
    missing_type: str | None = MISSING_TEXT
    commercial_code: str = "4"
    commercial_notice_days: int = 913
    standard_notice_days: int = -243
    alert_commercial: bool = False
    due_date_format: str = "yyyy-MM-dd"
    backlog_date_format: str = "dd-MM-yyyy"
    send_always: bool = True

    @property
    def type_codes(self) -> list[str]:
        """The known lease type codes, in the order of their labels."""
        return [label[0] for label in self.type_labels]


DEFAULT_RULES = Rules()

CORRECTED_RULES = Rules(
    markers=HEADER_MARKERS,
    keep_lone_keys=True,
    missing_type=None,
    alert_commercial=True,
    due_date_format="dd-MM-yyyy",
    send_always=False,
)
