"""Column expressions shared by the reports, checks and dashboard operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Break-status groups.
OPEN_STATUSES = ("OPEN", "ESCALATED")
CLOSED_STATUSES = ("RESOLVED", "CLOSED_AS_TIMING", "CLOSED_AS_VALID")

# Exception codes that describe a paired transaction whose fields differ.
MISMATCH_CODES = ("AMOUNT_MISMATCH", "DATE_MISMATCH", "CURRENCY_MISMATCH", "REFERENCE_MISMATCH")

# Match status each exception code requires.
REQUIRED_MATCH_STATUS = {
    "MATCHED": "MATCHED",
    "UNMATCHED_INTERNAL": "UNMATCHED",
    "UNMATCHED_EXTERNAL": "UNMATCHED",
    "AGED_OPEN_BREAK": "UNMATCHED",
    "AMOUNT_MISMATCH": "MISMATCH",
    "DATE_MISMATCH": "MISMATCH",
    "CURRENCY_MISMATCH": "MISMATCH",
    "REFERENCE_MISMATCH": "MISMATCH",
    "DUPLICATE_INTERNAL": "DUPLICATE",
    "DUPLICATE_EXTERNAL": "DUPLICATE",
}

DEFAULT_AGING_THRESHOLD_DAYS = 5

# Reference pattern of ledger references, found inside provider references.
LEDGER_REFERENCE_PATTERN = r"TXN-[0-9]{4}-[0-9]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def is_open(status: str | Column = "break_status") -> Column:
    return col(status).isin(*OPEN_STATUSES)


def is_closed(status: str | Column = "break_status") -> Column:
    return col(status).isin(*CLOSED_STATUSES)


def is_blank(c: str | Column) -> Column:
    """NULL, empty or spaces only. Tabs and other white space are not blank."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (Unicode aware)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def days_open(open_date: str | Column, as_of: str | dt.date) -> Column:
    """Calendar days from the open date to ``as_of``; NULL without an open date."""
    return F.datediff(F.lit(as_date(as_of)), col(open_date))


def aging_bucket(days: str | Column) -> Column:
    d = col(days)
    return (
        F.when(d.between(6, 10), "AGED_6_TO_10_DAYS")
        .when(d.between(11, 30), "AGED_11_TO_30_DAYS")
        .when(d.between(31, 90), "AGED_31_TO_90_DAYS")
        .when(d > 90, "AGED_OVER_90_DAYS")
        .otherwise("NOT_AGED")
    )


def priority_rank(priority: str | Column = "exception_priority") -> Column:
    p = col(priority)
    return F.when(p == "High", 1).when(p == "Medium", 2).when(p == "Low", 3).otherwise(4)


def reference_status(
    internal_id: str | Column = "internal_transaction_id",
    external_id: str | Column = "external_transaction_id",
    internal_ref: str | Column = "internal_reference",
    external_ref: str | Column = "external_reference",
    internal_match: str | Column = "internal_matching_reference",
    external_match: str | Column = "external_matching_reference",
) -> Column:
    """How the two sides' references compare; exact, case and spaces count."""
    i_found, e_found = col(internal_id).isNotNull(), col(external_id).isNotNull()
    im, em = col(internal_match), col(external_match)
    return (
        F.when(i_found & ~e_found, "INTERNAL_ONLY")
        .when(e_found & ~i_found, "EXTERNAL_ONLY")
        .when(col(internal_ref) == col(external_ref), "EXACT_REFERENCE_MATCH")
        .when(im == em, "NORMALIZED_REFERENCE_MATCH")
        .when(im.isNotNull() & em.isNotNull() & (im != em), "REFERENCE_MISMATCH")
        .otherwise("UNKNOWN")
    )


def half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero, in exact integer arithmetic.

    Both arguments must hold whole numbers; the result is a long. NULL when the
    denominator is zero or NULL.
    """
    n = numerator.cast("decimal(38,0)")
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def percent_2dp(part: str | Column, total: str | Column) -> Column:
    """100 x part / total rounded half up to 2 places, as decimal(5,2); NULL at zero total."""
    basis_points = half_up_quotient(col(part).cast("decimal(38,0)") * 10000, col(total))
    return (basis_points.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def exact_average_2dp(total: str | Column, count: str | Column) -> Column:
    """Exact mean of 2-place decimals, rounded half up to 2 places, as decimal(18,2)."""
    cents = half_up_quotient(col(total).cast("decimal(38,2)") * 100, col(count))
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def normalized_reference(supplied: str | Column, raw: str | Column,
                         pattern: str = LEDGER_REFERENCE_PATTERN) -> Column:
    """The reference used for matching.

    The supplied reference, trimmed of spaces, unless it is NULL or empty;
    otherwise the first ledger-style reference found inside the raw one;
    otherwise the raw reference trimmed and upper-cased.
    """
    supplied_ref = F.nullif(F.trim(col(supplied)), F.lit(""))
    found = F.nullif(F.regexp_extract(col(raw), pattern, 0), F.lit(""))
    return F.coalesce(supplied_ref, found, F.upper(F.trim(col(raw))))


def linking_reference(supplied: str | Column, raw: str | Column) -> Column:
    """The normalized reference where it can tie transactions together: NULL if it holds only white space."""
    reference = normalized_reference(supplied, raw)
    return F.when(reference.rlike(r"(?U)\S"), reference)


def reference_source(supplied: str | Column, raw: str | Column,
                     pattern: str = LEDGER_REFERENCE_PATTERN) -> Column:
    supplied_ref = F.nullif(F.trim(col(supplied)), F.lit(""))
    found = F.nullif(F.regexp_extract(col(raw), pattern, 0), F.lit(""))
    return F.when(supplied_ref.isNotNull(), "SUPPLIED").when(found.isNotNull(), "PATTERN").otherwise("RAW")


def signed_amount(amount: str | Column = "amount", direction: str | Column = "direction") -> Column:
    """Amount for IN, minus amount for OUT, NULL for any other direction."""
    a, d = col(amount), col(direction)
    return F.when(d == "IN", a).when(d == "OUT", -a)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def id_list(ids: Column) -> Column:
    """Ids ascending as plain decimals joined by comma and space (sorted before the cast)."""
    return F.array_join(F.transform(F.array_sort(ids), lambda x: x.cast("string")), ", ")


def names_row(id_column: str, row_id: str, key: str) -> Column:
    """Join condition ``id_column = key`` that spreads rows without an id over all partitions.

    One-sided results have no id on one side. Their join key is the negated
    ``row_id`` instead of NULL, so they don't all meet in one task; they still
    match nothing.
    """
    present = F.col(id_column).isNotNull()
    return (F.coalesce(F.col(id_column), -F.col(row_id)) == F.col(key)) & present


def any_rule_fails(rules: list[tuple[str, Column]]) -> Column:
    """True for rows that meet any violation predicate of ``rules`` (name, predicate); an unknown outcome is none."""
    return reduce(lambda a, b: a | b, [F.coalesce(broken, F.lit(False)) for _, broken in rules])


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the ``rules`` whose violation predicate a row meets."""
    return F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]), lambda name: name.isNotNull())
