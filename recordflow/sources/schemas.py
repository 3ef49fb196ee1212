"""Schemas of the lending system's extracts and deliveries."""

from __future__ import annotations

from datetime import date

from recordflow.functions.text import normalize_name

# Column headers exported by the lending system, in source order.
LOAN_HEADERS = (
    "Id",
    "Books",
    "Book checkout",
    "Book Returned",
    "Days allowed to borrow",
    "Customer ID",
)
CUSTOMER_HEADERS = ("Customer ID", "Customer Name")

LOAN_COLUMNS = tuple(map(normalize_name, LOAN_HEADERS))
CUSTOMER_COLUMNS = tuple(map(normalize_name, CUSTOMER_HEADERS))
LOAN_KEY = "id"
CUSTOMER_KEY = "customer_id"

# Snapshot date of the full extracts, and the default as-of date for reports.
EXTRACT_DATE = date(2024, 12, 31)

# Columns that order the delivered versions of a record; the greatest is the latest.
VERSION_ORDER = ("exported_at", "row_id")

_LOAN_FIELDS = ", ".join(f"{name} string" for name in LOAN_COLUMNS)
_CUSTOMER_FIELDS = ", ".join(f"{name} string" for name in CUSTOMER_COLUMNS)
_DELIVERY_FIELDS = "row_id bigint, exported_at timestamp_ntz, received_at timestamp_ntz"

TABLE_SCHEMAS = {
    "loans_raw": _LOAN_FIELDS,
    "customers_raw": _CUSTOMER_FIELDS,
    "loan_deliveries": f"{_DELIVERY_FIELDS}, {_LOAN_FIELDS}",
    "customer_deliveries": f"{_DELIVERY_FIELDS}, {_CUSTOMER_FIELDS}",
    "extract_files": (
        "file_id bigint, file_path string, file_kind string, "
        "received_at timestamp_ntz, file_text string"
    ),
}
