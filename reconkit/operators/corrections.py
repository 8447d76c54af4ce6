"""Corrected statement lines: what a provider's later version of a line changes in the stored results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import MISMATCH_CODES, is_open, normalized_reference
from reconkit.operators.lifecycle import recode
from reconkit.operators.matching import PASSES, internal_sides, status_of
from reconkit.sources.tables import STATEMENT_VERSION_COLUMNS, Tables

_COMPARED = ("account_id", "ref", "ttype", "direction", "currency", "amount", "tdate")


def pass_of_pair(booking: str, line: str) -> Column:
    """Code of the first matching pass that accepts a booking and a line, both structs of side columns; NULL if none does."""
    code = F.lit(None).cast("string")
    for p in reversed(PASSES):
        meets = [F.col(f"{booking}.{c}") == F.col(f"{line}.{c}") for c in p.key]
        if p.condition:
            meets.append(F.col(f"{booking}.{p.condition}") != F.col(f"{line}.{p.condition}"))
        code = F.when(reduce(Column.__and__, meets), F.lit(p.code)).otherwise(code)
    return code


def corrected_results(t: Tables) -> DataFrame:
    """Stored pairs whose statement line differs now from the version that their run saw.

    Few lines ever have a second version, so those are found first by their ids
    alone and only their rows are read further. Of the versions loaded on one day
    only the last can count, which bounds what a result is compared with.
    """
    external = t.external_transactions
    again = external.groupBy("external_transaction_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    version = F.struct(*STATEMENT_VERSION_COLUMNS)
    versions = external.join(again, "external_transaction_id", "left_semi").groupBy(
        "external_transaction_id", F.to_date("created_at").alias("_day")).agg(F.max(version).alias("version"))
    types = t.exception_types.where(F.col("exception_code").isin("MATCHED", *MISMATCH_CODES)).select("exception_type_id", "exception_code")
    runs = t.reconciliation_runs.select("reconciliation_run_id", "run_date")
    pairs = t.reconciliation_results.select(
        "reconciliation_result_id", "reconciliation_run_id", "internal_transaction_id", "external_transaction_id", "exception_type_id", "break_status",
    ).join(versions, "external_transaction_id").join(types, "exception_type_id").join(runs, "reconciliation_run_id")
    seen = pairs.groupBy("reconciliation_result_id", "internal_transaction_id", "external_transaction_id", "exception_code", "break_status").agg(
        F.max("version").alias("_current"), F.max(F.when(F.col("_day") <= F.col("run_date"), F.col("version"))).alias("_seen"))

    def sides(which: str) -> Column:
        """The fields that matching compares, under the names it gives them."""
        v = {c: F.col(f"{which}.{c}") for c in STATEMENT_VERSION_COLUMNS}
        return F.struct(
            v["account_id"].alias("account_id"), normalized_reference(v["matching_reference"], v["external_reference"]).alias("ref"),
            v["transaction_type"].alias("ttype"), v["direction"].alias("direction"), v["currency_code"].alias("currency"),
            v["amount"].alias("amount"), v["value_date"].alias("tdate"))

    changed = seen.where("_seen IS NOT NULL").withColumns({"seen": sides("_seen"), "current": sides("_current")}).where(
        ~F.col("seen").eqNullSafe(F.col("current")))
    bookings = internal_sides(t.internal_transactions).select(F.col("id").alias("internal_transaction_id"), F.struct(*_COMPARED).alias("booking"))
    judged = changed.join(bookings, "internal_transaction_id").withColumn("current_code", pass_of_pair("booking", "current"))
    holds = F.col("current_code").eqNullSafe("MATCHED")
    return judged.select(
        "reconciliation_result_id", "external_transaction_id", "exception_code", "current_code",
        F.when((F.col("exception_code") == "MATCHED") & ~holds, "OPEN").when(is_open() & holds, "RESOLVED")
        .otherwise(F.col("break_status")).alias("break_status"),
        F.col("seen.amount").alias("seen_amount"), F.col("current.amount").alias("current_amount"),
        F.to_date("_current.created_at").alias("corrected_on"),
        F.abs(F.col("booking.amount") - F.col("current.amount")).cast("decimal(18,2)").alias("amount_difference"),
        F.abs(F.datediff("booking.tdate", "current.tdate")).alias("date_difference_days"))


def revise_results(results: DataFrame, corrections: DataFrame, types: DataFrame) -> DataFrame:
    """``results`` after ``corrections``: matches that no longer hold are open breaks, and settled breaks are resolved.

    A reopened match takes the code that booking and line have now. If no rule
    pairs them any more, it stays as an unmatched booking without the line, which
    the next run then matches afresh. All other results come out unchanged.
    """
    fix = corrections.select(F.col("reconciliation_result_id").alias("_id"), F.col("break_status").alias("_status"), "corrected_on",
                             F.coalesce("current_code", F.lit("UNMATCHED_INTERNAL")).alias("exception_code"), F.col("current_code").isNull().alias("_apart"),
                             F.col("amount_difference").alias("_amount"), F.col("date_difference_days").alias("_days"))
    joined = recode(results.withColumnRenamed("exception_type_id", "_stored_type").join(
        fix, results["reconciliation_result_id"] == fix["_id"], "left"), types)
    moved = F.coalesce(F.col("_status") != F.col("break_status"), F.lit(False))
    opened, resolved = moved & (F.col("_status") == "OPEN"), moved & (F.col("_status") == "RESOLVED")
    paired = ~F.col("_apart")
    new = {
        "external_transaction_id": F.when(opened & F.col("_apart"), F.lit(None)).otherwise(F.col("external_transaction_id")),
        "exception_type_id": F.when(opened, F.col("exception_type_id")).otherwise(F.col("_stored_type")),
        "match_status": F.when(opened, status_of(F.col("exception_code"))).otherwise(F.col("match_status")),
        "break_status": F.when(moved, F.col("_status")).otherwise(F.col("break_status")),
        "break_open_date": F.when(opened, F.col("corrected_on")).otherwise(F.col("break_open_date")),
        "break_resolved_date": F.when(resolved, F.col("corrected_on")).when(opened, F.lit(None)).otherwise(F.col("break_resolved_date")),
        "amount_difference": F.when(opened, F.when(paired, F.col("_amount"))).otherwise(F.col("amount_difference")),
        "date_difference_days": F.when(opened, F.when(paired, F.col("_days"))).otherwise(F.col("date_difference_days")),
    }
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in results.columns])
