"""What analysts need to clear breaks: cases, precedents, drafts of missing bookings and provider formats."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import CLOSED_STATUSES, is_open, linking_reference, normalized_reference, reference_source
from reconkit.operators.groups import linked_nodes
from reconkit.operators.lifecycle import latest_adjustments
from reconkit.session import checkpoint_dir, materialised, remove_own_folder, unique_suffix
from reconkit.sources.tables import Tables, latest_statement_lines


def _booked_references(internal: DataFrame) -> DataFrame:
    """Every reference that the ledger holds, once, as ``_booked``."""
    return internal.select(linking_reference("matching_reference", "transaction_reference").alias("_booked")).dropna().distinct()


def profile_reference_formats(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Each provider's reference formats, and how many of their lines name a booking.

    A format is the raw reference in upper case with ``#`` for each run of
    digits. Lines are counted for each format and reference before the ledger is
    joined, so a reference that many lines carry is one row there.
    """
    raw = F.translate(F.trim("external_reference"), string.ascii_lowercase, string.ascii_uppercase)
    lines = latest_statement_lines(external, "matching_reference", "statement_source", "value_date").select(
        "statement_source", F.regexp_replace(raw, "[0-9]+", "#").alias("reference_format"), "external_reference", "value_date",
        linking_reference("matching_reference", "external_reference").alias("_reference"),
        (reference_source("matching_reference", "external_reference") == "RAW").alias("_raw"))
    key = ["statement_source", "reference_format"]
    counted = lines.groupBy(*key, "_reference").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("_raw").alias("_raws"), F.min("value_date").alias("_first"),
        F.max("value_date").alias("_last"), F.min("external_reference").alias("_example"))
    found = counted.join(_booked_references(internal), F.col("_reference") == F.col("_booked"), "left")
    return found.groupBy(*key).agg(
        F.sum("_lines").alias("line_count"), F.sum("_raws").alias("raw_count"),
        F.sum(F.when(F.col("_booked").isNotNull(), F.col("_lines")).otherwise(0)).alias("booked_count"),
        F.min("_first").alias("first_value_date"), F.max("_last").alias("last_value_date"), F.min("_example").alias("example_reference"))


def explain_amount_mismatches(t: Tables) -> DataFrame:
    """Open amount mismatches with the closed ones that had the same deduction by the same kind of provider.

    Closed mismatches are summed up for each deduction, statement source,
    currency and direction, so an open one meets a single row however many
    precedents it has.
    """
    mismatch = t.exception_types.where(F.col("exception_code") == "AMOUNT_MISMATCH").select("exception_type_id")
    results = t.reconciliation_results.where(is_open() | F.col("break_status").isin(*CLOSED_STATUSES)).join(
        mismatch, "exception_type_id", "left_semi").select(
        "reconciliation_result_id", "internal_transaction_id", "external_transaction_id", "break_status", "break_resolved_date")
    lines = latest_statement_lines(
        t.external_transactions.join(results, "external_transaction_id", "left_semi"), "matching_reference", "statement_source", "currency_code", "direction")
    compared = results.join(t.internal_transactions.select("internal_transaction_id", F.col("amount").alias("_booked")), "internal_transaction_id").join(
        lines, "external_transaction_id").withColumn("deduction", (F.col("_booked") - F.col("amount")).cast("decimal(18,2)")).where("deduction IS NOT NULL")
    kind = ["deduction", "statement_source", "currency_code", "direction"]
    latest = F.max(F.struct("break_resolved_date", "reconciliation_result_id"))["reconciliation_result_id"]
    precedents = compared.where(~is_open()).groupBy(*kind).agg(F.count(F.lit(1)).alias("_precedents"), latest.alias("latest_precedent_id"))
    adjusted = latest_adjustments(t.manual_adjustments).select(
        F.col("reconciliation_result_id").alias("latest_precedent_id"), F.col("last_adjustment_type").alias("precedent_adjustment_type"))
    return compared.where(is_open()).join(precedents.join(adjusted, "latest_precedent_id", "left"), kind, "left").select(
        "reconciliation_result_id", "deduction", F.coalesce("_precedents", F.lit(0)).cast("long").alias("precedent_count"),
        "latest_precedent_id", "precedent_adjustment_type")


def group_breaks_into_cases(results: DataFrame, internal: DataFrame, external: DataFrame) -> DataFrame:
    """Open breaks with the case they belong to: all that name the same transactions or references, directly or through others.

    Breaks that share an id or a reference are each linked to the smallest among
    them, never to one another, so a reference that many breaks share gives as
    many links as it has breaks. Only links are followed further.
    """
    spark = results.sparkSession
    stage = f"{checkpoint_dir(spark)}/cases-{unique_suffix()}"
    breaks = materialised(results.where(is_open()).select("reconciliation_result_id", "internal_transaction_id", "external_transaction_id"), stage)

    def named(rows: DataFrame, key: str, raw: str, side: str) -> DataFrame:
        by_id = breaks.where(F.col(key).isNotNull()).select("reconciliation_result_id", F.concat(F.lit(side), F.col(key)).alias("_shared"))
        references = rows.select(key, F.concat(F.lit("reference "), linking_reference("matching_reference", raw)).alias("_shared")).dropna()
        return by_id.unionByName(breaks.join(references, key).select("reconciliation_result_id", "_shared"))

    lines = latest_statement_lines(external.join(breaks, "external_transaction_id", "left_semi"), "matching_reference")
    shared = materialised(named(internal, "internal_transaction_id", "transaction_reference", "booking ").unionByName(
        named(lines, "external_transaction_id", "external_reference", "line ")).distinct(), stage)
    first = shared.groupBy("_shared").agg(F.min("reconciliation_result_id").alias("a"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = shared.join(first, "_shared").select("a", F.col("reconciliation_result_id").alias("b"))
    least = linked_nodes(links, stage)
    cases = breaks.join(least, F.col("reconciliation_result_id") == F.col("node"), "left").select(
        "reconciliation_result_id", F.coalesce("least", "reconciliation_result_id").alias("case_id"))
    sizes = cases.groupBy("case_id").agg(F.count(F.lit(1)).alias("case_break_count"))
    found = materialised(cases.join(sizes, "case_id").select("reconciliation_result_id", "case_id", "case_break_count"))
    remove_own_folder(spark, stage)
    return found


def draft_missing_bookings(t: Tables) -> DataFrame:
    """The booking that the ledger lacks behind each open statement-only break, in the ledger's columns.

    Until it is loaded, a draft bears the id of its statement line. Lines whose
    reference the ledger knows on any account give no draft, nor do breaks that
    an analyst has adjusted.
    """
    codes = t.exception_types.where(F.col("exception_code").isin("UNMATCHED_EXTERNAL", "AGED_OPEN_BREAK")).select("exception_type_id")
    waiting = (
        t.reconciliation_results.where(is_open() & F.col("internal_transaction_id").isNull() & F.col("external_transaction_id").isNotNull())
        .join(codes, "exception_type_id", "left_semi")
        .join(t.manual_adjustments.select("reconciliation_result_id"), "reconciliation_result_id", "left_anti"))
    lines = latest_statement_lines(
        t.external_transactions.join(waiting, "external_transaction_id", "left_semi"), "matching_reference", "account_id", "transaction_type",
        "direction", "currency_code", "value_date", "booking_date")
    # Lines without a usable reference get a key that no booking has, so they don't all meet in one task.
    key = F.coalesce(linking_reference("matching_reference", "external_reference"), F.concat(F.lit(" "), F.col("external_transaction_id")))
    missing = lines.withColumn("_key", key).join(_booked_references(t.internal_transactions), F.col("_key") == F.col("_booked"), "left_anti")
    return missing.join(t.accounts.select("account_id", "fund_id"), "account_id", "left").select(
        F.col("external_transaction_id").alias("internal_transaction_id"), "fund_id", "account_id",
        *[normalized_reference("matching_reference", "external_reference").alias(c) for c in ("transaction_reference", "matching_reference")],
        "transaction_type", "direction", "currency_code", "amount", F.lit(None).cast("date").alias("trade_date"),
        F.col("value_date").alias("settlement_date"), "booking_date", F.lit("PENDING").alias("transaction_status"))
