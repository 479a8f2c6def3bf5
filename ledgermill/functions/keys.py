"""Key expressions for a filing: company id, closing date, year and code priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSING_DATE_COLUMN = "date_cloture_exercice"
PERIOD_KEY = ["SIREN", CLOSING_DATE_COLUMN]
YEAR_KEY = ["SIREN", "year"]

# Filing identity fields that are stored as columns, in schema order.
IDENTITY_COLUMNS = (
    "siren",
    "date_cloture_exercice",
    "code_type_bilan",
    "code_motif",
    "date_cloture_precedente",
    "duree_exercice",
    "date_depot",
    "code_activite",
    "denomination",
    "adresse",
    "code_postal",
)
ORIGIN_COLUMNS = ("file_path", "inner_name", "member_name")
DELIVERY_COLUMNS = ("delivery_year", "delivery_month")

# The registry's form types and entry codes, highest priority first.
FORM_TYPES = ("C", "K", "S", "B", "A")
ENTRY_CODES = ("00", "01", "1A", "06")

# Deliveries are laid out as <marker>/<channel>/<year>/<month>/.../<file>.
DELIVERY_MARKER = "Bilans_Donnees_Saisies"


def normalize_company_id(raw_id: Column | str) -> Column:
    """Trim the id and left-pad it with zeros to nine characters; null if blank. Longer ids are never truncated."""
    trimmed = F.trim(raw_id)
    return F.when(
        trimmed != "", F.lpad(trimmed, F.greatest(F.length(trimmed), F.lit(9)), "0")
    )


def parse_closing_date(date_col: str = CLOSING_DATE_COLUMN) -> Column:
    """Parse a YYYYMMDD column as a date, returning null for other formats and invalid dates."""
    iso_date = F.concat_ws(
        "-",
        F.substring(date_col, 1, 4),
        F.substring(date_col, 5, 2),
        F.substring(date_col, 7, 2),
    )
    return F.when(
        F.col(date_col).rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date")
    )


def calendar_year(date_col: str = CLOSING_DATE_COLUMN) -> Column:
    """Extract the year from a valid closing date, as a string."""
    return F.substring(date_col, 1, 4)


def closing_month(date_col: str = CLOSING_DATE_COLUMN) -> Column:
    """Extract the month (1 to 12) from a valid closing date."""
    return F.substring(date_col, 5, 2).try_cast("int")


def fiscal_year(date_col: str = CLOSING_DATE_COLUMN) -> Column:
    """Return the year covering most of a twelve-month period. January to June closings map to the prior year."""
    return calendar_year(date_col).try_cast("int") - (
        closing_month(date_col) <= 6
    ).cast("int")


def known_code_or_null(code_col: str, known_codes: Sequence[str]) -> Column:
    """Return the code if it is in ``known_codes``, otherwise null."""
    return F.when(F.col(code_col).isin(*known_codes), F.col(code_col))


def _place(code_col: str, priority_order: Sequence[str]) -> Column:
    branches = " ".join(
        f"WHEN '{code}' THEN {rank}" for rank, code in enumerate(priority_order)
    )
    return F.expr(f"CASE {code_col} {branches} ELSE {len(priority_order)} END")


def code_rank() -> Column:
    """Return a filing's priority by form type, then entry code. Lower takes precedence; unknown codes sort last."""
    return _place("code_type_bilan", FORM_TYPES) * (len(ENTRY_CODES) + 1) + _place(
        "code_motif", ENTRY_CODES
    )


def sector() -> Column:
    """Return the first two characters of the activity code."""
    return F.substring("code_activite", 1, 2)


def region() -> Column:
    """Return the first two characters of the postcode."""
    return F.substring("code_postal", 1, 2)


def parse_delivery_period(path_col: str = "file_path") -> dict[str, Column]:
    """Extract the delivery year and month from a path. Both are null if it does not match the directory layout."""
    pattern = f"{DELIVERY_MARKER}/[^/]*/([^/]*)/([^/]*)/"
    return {
        name: F.when(
            F.col(path_col).rlike(pattern), F.regexp_extract(path_col, pattern, group)
        )
        for group, name in enumerate(DELIVERY_COLUMNS, start=1)
    }
