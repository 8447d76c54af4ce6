"""Declared schemas and constraint metadata of the nine reconciliation tables.

Parquet and Spark do not enforce NOT NULL, CHECK, key or length constraints on
read, so the constraints live here as data and are evaluated as DataFrame
operators (see ``reconkit.operators.constraints``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "currencies": _schema(
        ("currency_code", T.StringType()),
        ("currency_name", T.StringType()),
        ("decimal_places", T.IntegerType()),
        ("is_supported", T.BooleanType()),
    ),
    "funds": _schema(
        ("fund_id", T.LongType()),
        ("fund_code", T.StringType()),
        ("fund_name", T.StringType()),
        ("base_currency", T.StringType()),
        ("is_active", T.BooleanType()),
        ("created_at", _TS),
    ),
    "accounts": _schema(
        ("account_id", T.LongType()),
        ("fund_id", T.LongType()),
        ("account_number", T.StringType()),
        ("account_name", T.StringType()),
        ("account_type", T.StringType()),
        ("currency_code", T.StringType()),
        ("is_active", T.BooleanType()),
    ),
    "internal_transactions": _schema(
        ("internal_transaction_id", T.LongType()),
        ("fund_id", T.LongType()),
        ("account_id", T.LongType()),
        ("transaction_reference", T.StringType()),
        ("matching_reference", T.StringType()),
        ("transaction_type", T.StringType()),
        ("direction", T.StringType()),
        ("currency_code", T.StringType()),
        ("amount", _D),
        ("trade_date", T.DateType()),
        ("settlement_date", T.DateType()),
        ("booking_date", T.DateType()),
        ("source_system", T.StringType()),
        ("transaction_status", T.StringType()),
        ("created_at", _TS),
    ),
    "external_transactions": _schema(
        ("external_transaction_id", T.LongType()),
        ("account_id", T.LongType()),
        ("external_reference", T.StringType()),
        ("matching_reference", T.StringType()),
        ("statement_reference", T.StringType()),
        ("transaction_type", T.StringType()),
        ("direction", T.StringType()),
        ("currency_code", T.StringType()),
        ("amount", _D),
        ("value_date", T.DateType()),
        ("booking_date", T.DateType()),
        ("counterparty", T.StringType()),
        ("statement_source", T.StringType()),
        ("created_at", _TS),
    ),
    "reconciliation_runs": _schema(
        ("reconciliation_run_id", T.LongType()),
        ("run_date", T.DateType()),
        ("period_start_date", T.DateType()),
        ("period_end_date", T.DateType()),
        ("run_status", T.StringType()),
        ("created_by", T.StringType()),
        ("created_at", _TS),
    ),
    "exception_types": _schema(
        ("exception_type_id", T.LongType()),
        ("exception_code", T.StringType()),
        ("exception_name", T.StringType()),
        ("exception_description", T.StringType()),
        ("exception_priority", T.StringType()),
    ),
    "reconciliation_results": _schema(
        ("reconciliation_result_id", T.LongType()),
        ("reconciliation_run_id", T.LongType()),
        ("internal_transaction_id", T.LongType()),
        ("external_transaction_id", T.LongType()),
        ("exception_type_id", T.LongType()),
        ("match_status", T.StringType()),
        ("break_status", T.StringType()),
        ("break_open_date", T.DateType()),
        ("break_resolved_date", T.DateType()),
        ("amount_difference", _D),
        ("date_difference_days", T.IntegerType()),
        ("notes", T.StringType()),
        ("created_at", _TS),
    ),
    "manual_adjustments": _schema(
        ("manual_adjustment_id", T.LongType()),
        ("reconciliation_result_id", T.LongType()),
        ("adjustment_date", T.DateType()),
        ("adjustment_type", T.StringType()),
        ("adjustment_amount", _D),
        ("adjustment_reason", T.StringType()),
        ("adjusted_by", T.StringType()),
        ("created_at", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Market data that some reports look up; not part of the reconciliation's own tables.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "business_calendar": _schema(
        ("calendar_day_id", T.LongType()),
        ("currency_code", T.StringType()),
        ("calendar_date", T.DateType()),
        ("is_business_day", T.BooleanType()),
        ("holiday_name", T.StringType()),
    ),
    "fx_rates": _schema(
        ("fx_rate_id", T.LongType()),
        ("currency_code", T.StringType()),
        ("rate_date", T.DateType()),
        ("usd_per_unit", T.DecimalType(18, 8)),
    ),
}

# Parents before children, the order in which a load must validate and write.
LOAD_ORDER: tuple[str, ...] = (
    "currencies",
    "funds",
    "accounts",
    "internal_transactions",
    "external_transactions",
    "reconciliation_runs",
    "exception_types",
    "reconciliation_results",
    "manual_adjustments",
)


def primary_key(table: str) -> str:
    """Each table's primary key is its first column."""
    return SCHEMAS[table].fieldNames()[0]


# Columns that may hold NULL; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "currencies": frozenset(),
    "funds": frozenset(),
    "accounts": frozenset(),
    "internal_transactions": frozenset({"trade_date"}),
    "external_transactions": frozenset({"counterparty"}),
    "reconciliation_runs": frozenset(),
    "exception_types": frozenset({"exception_description"}),
    "reconciliation_results": frozenset(
        {
            "internal_transaction_id",
            "external_transaction_id",
            "break_open_date",
            "break_resolved_date",
            "amount_difference",
            "date_difference_days",
            "notes",
        }
    ),
    "manual_adjustments": frozenset({"adjustment_amount"}),
}


def required_columns(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c not in NULLABLE[table]]


# Unique keys besides the primary keys: (table, key columns).
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("funds", ("fund_code",)),
    ("exception_types", ("exception_code",)),
    ("accounts", ("fund_id", "account_number")),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("funds", "base_currency", "currencies", "currency_code"),
    ("accounts", "fund_id", "funds", "fund_id"),
    ("accounts", "currency_code", "currencies", "currency_code"),
    ("internal_transactions", "fund_id", "funds", "fund_id"),
    ("internal_transactions", "account_id", "accounts", "account_id"),
    ("internal_transactions", "currency_code", "currencies", "currency_code"),
    ("external_transactions", "account_id", "accounts", "account_id"),
    ("external_transactions", "currency_code", "currencies", "currency_code"),
    ("reconciliation_results", "reconciliation_run_id", "reconciliation_runs", "reconciliation_run_id"),
    ("reconciliation_results", "internal_transaction_id", "internal_transactions", "internal_transaction_id"),
    ("reconciliation_results", "external_transaction_id", "external_transactions", "external_transaction_id"),
    ("reconciliation_results", "exception_type_id", "exception_types", "exception_type_id"),
    ("manual_adjustments", "reconciliation_result_id", "reconciliation_results", "reconciliation_result_id"),
)

# Enumerated vocabularies, compared case-sensitively.
ACCOUNT_TYPES = ("CASH", "CUSTODY", "SETTLEMENT", "PSP", "FEE")
DIRECTIONS = ("IN", "OUT")
TRANSACTION_TYPES = (
    "SUBSCRIPTION",
    "REDEMPTION",
    "CASH_TRANSFER",
    "FEE",
    "INTEREST",
    "DIVIDEND",
    "CORPORATE_ACTION",
    "FX",
    "ADJUSTMENT",
)
TRANSACTION_STATUSES = ("BOOKED", "PENDING", "CANCELLED", "ADJUSTED")
STATEMENT_SOURCES = ("Bank", "Custodian", "PSP", "Broker", "Transfer Agent")
RUN_STATUSES = ("STARTED", "COMPLETED", "FAILED", "REVIEWED")
PRIORITIES = ("Low", "Medium", "High")
MATCH_STATUSES = ("MATCHED", "UNMATCHED", "MISMATCH", "DUPLICATE")
BREAK_STATUSES = ("NOT_APPLICABLE", "OPEN", "RESOLVED", "CLOSED_AS_TIMING", "CLOSED_AS_VALID", "ESCALATED")
ADJUSTMENT_TYPES = (
    "INTERNAL_BOOKING_CORRECTION",
    "EXTERNAL_REFERENCE_UPDATE",
    "DATE_CORRECTION",
    "AMOUNT_CORRECTION",
    "MANUAL_MATCH",
    "TIMING_DIFFERENCE_CONFIRMED",
    "WRITE_OFF",
    "OTHER",
)

# (table, column, allowed values)
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("accounts", "account_type", ACCOUNT_TYPES),
    ("internal_transactions", "transaction_type", TRANSACTION_TYPES),
    ("internal_transactions", "direction", DIRECTIONS),
    ("internal_transactions", "transaction_status", TRANSACTION_STATUSES),
    ("external_transactions", "transaction_type", TRANSACTION_TYPES),
    ("external_transactions", "direction", DIRECTIONS),
    ("external_transactions", "statement_source", STATEMENT_SOURCES),
    ("reconciliation_runs", "run_status", RUN_STATUSES),
    ("exception_types", "exception_priority", PRIORITIES),
    ("reconciliation_results", "match_status", MATCH_STATUSES),
    ("reconciliation_results", "break_status", BREAK_STATUSES),
    ("manual_adjustments", "adjustment_type", ADJUSTMENT_TYPES),
)

# Declared maximum text lengths, in characters: (table, column, limit).
LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("currencies", "currency_code", 3),
    ("currencies", "currency_name", 100),
    ("funds", "fund_code", 50),
    ("funds", "fund_name", 255),
    ("funds", "base_currency", 3),
    ("accounts", "account_number", 100),
    ("accounts", "account_name", 255),
    ("accounts", "account_type", 50),
    ("accounts", "currency_code", 3),
    ("internal_transactions", "transaction_reference", 100),
    ("internal_transactions", "matching_reference", 100),
    ("internal_transactions", "transaction_type", 50),
    ("internal_transactions", "direction", 10),
    ("internal_transactions", "currency_code", 3),
    ("internal_transactions", "source_system", 100),
    ("internal_transactions", "transaction_status", 50),
    ("external_transactions", "external_reference", 100),
    ("external_transactions", "matching_reference", 100),
    ("external_transactions", "statement_reference", 100),
    ("external_transactions", "transaction_type", 50),
    ("external_transactions", "direction", 10),
    ("external_transactions", "currency_code", 3),
    ("external_transactions", "counterparty", 255),
    ("external_transactions", "statement_source", 100),
    ("reconciliation_runs", "run_status", 50),
    ("reconciliation_runs", "created_by", 100),
    ("exception_types", "exception_code", 100),
    ("exception_types", "exception_name", 255),
    ("exception_types", "exception_priority", 50),
    ("reconciliation_results", "match_status", 50),
    ("reconciliation_results", "break_status", 50),
    ("manual_adjustments", "adjustment_type", 100),
    ("manual_adjustments", "adjusted_by", 100),
)

# Non-negative amounts and the decimal-places range: (table, column, low, high).
RANGES: tuple[tuple[str, str, int, int | None], ...] = (
    ("currencies", "decimal_places", 0, 6),
    ("internal_transactions", "amount", 0, None),
    ("external_transactions", "amount", 0, None),
    ("manual_adjustments", "adjustment_amount", 0, None),
)

# Defaults for columns a loader may omit (not for explicit NULLs).
DEFAULTS: dict[str, dict[str, object]] = {
    "currencies": {"decimal_places": 2, "is_supported": True},
    "funds": {"is_active": True},
    "accounts": {"is_active": True},
    "internal_transactions": {"source_system": "LEDGER"},
}
