"""Analytic reports beyond the standard views: accuracy by fund and provider,
exposure, backlog history, resolution times, analyst activity and cash-flow
comparison, plus the coverage queries that find what no result covers yet.

Every aggregate is partial (map-side) before its shuffle; the only global sort
is the top-k counterparty ranking, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.functions.columns import (
    DEFAULT_AGING_THRESHOLD_DAYS,
    CLOSED_STATUSES,
    id_list,
    is_open,
    month_start,
    normalized_reference,
    percent_2dp,
    reference_source,
    signed_amount,
    strip_ws,
)
from reconkit.operators.runs import assign_run
from reconkit.sources.tables import Tables, latest_statement_lines

_DEC28 = "decimal(28,2)"


def fund_accuracy_summary(detail: DataFrame) -> DataFrame:
    """Per fund and month of period end: results, matches, open breaks and accuracy."""
    return (
        detail.groupBy("fund_code", month_start("period_end_date").alias("reconciliation_month"))
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.count_if(F.col("match_status") == "MATCHED").alias("matched_count"),
            F.count_if(is_open()).alias("open_break_count"),
        )
        .withColumn("reconciliation_accuracy_pct", percent_2dp("matched_count", "total_results"))
    )


def statement_source_accuracy(outline: DataFrame, external: DataFrame) -> DataFrame:
    """Per statement source and month: how often results with a statement line are clean matches."""
    lines = latest_statement_lines(external, "statement_source").select(
        F.col("external_transaction_id").alias("_e_id"), "statement_source"
    )
    joined = outline.join(lines, outline["external_transaction_id"] == lines["_e_id"], "inner")
    return (
        joined.groupBy("statement_source", month_start("period_end_date").alias("reconciliation_month"))
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.count_if(F.col("match_status") == "MATCHED").alias("matched_count"),
        )
        .withColumn("exception_count", F.col("total_results") - F.col("matched_count"))
        .withColumn("reconciliation_accuracy_pct", percent_2dp("matched_count", "total_results"))
        .select("statement_source", "reconciliation_month", "total_results", "matched_count",
                "exception_count", "reconciliation_accuracy_pct")
    )


def account_break_exposure(open_detail: DataFrame) -> DataFrame:
    """Per account and currency: open-break count, oldest open date, differences, one-sided value."""
    one_sided = (
        F.when(F.col("reference_status") == "INTERNAL_ONLY", F.col("internal_amount"))
        .when(F.col("reference_status") == "EXTERNAL_ONLY", F.col("external_amount"))
    )
    zero = F.lit(0).cast(_DEC28)
    return (
        open_detail.groupBy(
            "account_id", F.coalesce("internal_currency", "external_currency").alias("currency")
        )
        .agg(
            F.count(F.lit(1)).alias("open_break_count"),
            F.min("break_open_date").alias("oldest_break_open_date"),
            F.sum(F.abs("amount_difference")).alias("_abs"),
            F.sum(one_sided).alias("_one"),
        )
        .select(
            "account_id", "currency", "open_break_count", "oldest_break_open_date",
            F.coalesce(F.col("_abs").cast(_DEC28), zero).alias("total_abs_amount_difference"),
            F.coalesce(F.col("_one").cast(_DEC28), zero).alias("one_sided_amount"),
        )
    )


def month_ends(spark, first: dt.date, last: dt.date) -> DataFrame:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))


def open_break_backlog(results: DataFrame, first: dt.date, last: dt.date,
                       threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    """Open-break backlog and aged share at each month end, rebuilt from open and resolved dates.

    Each break becomes at most four +1/-1 events at the month ends where it
    enters the backlog, becomes aged and leaves; the events are aggregated per
    month end (a handful of groups) and summed cumulatively. No break is
    compared with every month end.
    """
    spark = results.sparkSession
    ends = month_ends(spark, first, last)
    first_end = dt.date(first.year, first.month, calendar.monthrange(first.year, first.month)[1])
    breaks = results.where(
        ~F.col("break_status").eqNullSafe("NOT_APPLICABLE") & F.col("break_open_date").isNotNull()
    ).select(
        F.last_day("break_open_date").alias("open_me"),
        F.last_day(F.date_add("break_open_date", threshold + 1)).alias("aged_me"),
        F.last_day("break_resolved_date").alias("close_me"),
    )
    floor = F.lit(first_end)

    def events(start_col: str, value_name: str) -> DataFrame:
        start = F.col(start_col)
        end = F.col("close_me")
        counts_somewhere = end.isNull() | (end > start)
        enter = breaks.where(counts_somewhere).select(
            F.greatest(start, floor).alias("month_end"), F.lit(1).alias(value_name))
        leave = breaks.where(counts_somewhere & end.isNotNull()).select(
            F.greatest(end, floor).alias("month_end"), F.lit(-1).alias(value_name))
        return enter.unionByName(leave)

    open_ev = events("open_me", "d_open").withColumn("d_aged", F.lit(0))
    aged_ev = events("aged_me", "d_aged").withColumn("d_open", F.lit(0))
    deltas = open_ev.unionByName(aged_ev).groupBy("month_end").agg(
        F.sum("d_open").alias("d_open"), F.sum("d_aged").alias("d_aged")
    )
    w = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ends.join(deltas, "month_end", "left")
        .select(
            "month_end",
            F.sum(F.coalesce("d_open", F.lit(0))).over(w).cast("long").alias("open_break_count"),
            F.sum(F.coalesce("d_aged", F.lit(0))).over(w).cast("long").alias("aged_break_count"),
        )
    )


def break_resolution_times(results: DataFrame, types: DataFrame) -> DataFrame:
    """Per exception code: closed-break count, mean and longest days to resolve, share within 5 days."""
    days = F.datediff("break_resolved_date", "break_open_date")
    closed = (
        results.where(
            F.col("break_status").isin(*CLOSED_STATUSES)
            & F.col("break_open_date").isNotNull()
            & F.col("break_resolved_date").isNotNull()
            & (F.col("break_resolved_date") >= F.col("break_open_date"))
        )
        .join(types.select("exception_type_id", "exception_code"), "exception_type_id", "inner")
        .withColumn("_days", days)
    )
    return closed.groupBy("exception_code").agg(
        F.count(F.lit(1)).alias("closed_count"),
        F.avg("_days").cast("double").alias("average_days_to_resolve"),
        F.max("_days").alias("max_days_to_resolve"),
        F.count_if(F.col("_days") <= 5).alias("closed_within_5_days"),
    )


def adjustment_activity_by_analyst(adjustments: DataFrame) -> DataFrame:
    return adjustments.groupBy("adjusted_by", "adjustment_type").agg(
        F.count(F.lit(1)).alias("adjustment_count"),
        F.count_distinct("reconciliation_result_id").alias("results_touched"),
        F.sum("adjustment_amount").cast(_DEC28).alias("total_adjustment_amount"),
        F.min("adjustment_date").alias("first_adjustment_date"),
        F.max("adjustment_date").alias("last_adjustment_date"),
    )


def unsupported_currency_rows(t: Tables) -> DataFrame:
    """Funds, accounts and transactions held in a currency flagged unsupported."""
    unsupported = t.currencies.where(~F.col("is_supported")).select(
        F.col("currency_code").alias("_code")
    ).distinct()
    parts = []
    for table, key, col in (
        ("funds", "fund_id", "base_currency"),
        ("accounts", "account_id", "currency_code"),
        ("internal_transactions", "internal_transaction_id", "currency_code"),
        ("external_transactions", "external_transaction_id", "currency_code"),
    ):
        df = t[table]
        parts.append(
            df.join(unsupported, df[col] == unsupported["_code"], "left_semi").select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                F.col(col).alias("currency_code"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def top_unmatched_counterparties(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` counterparties with the most open statement-only breaks."""
    types = t.exception_types.where(F.col("exception_code") == "UNMATCHED_EXTERNAL").select("exception_type_id")
    results = t.reconciliation_results.where(is_open()).join(types, "exception_type_id", "left_semi")
    lines = latest_statement_lines(t.external_transactions, "counterparty").select(
        F.col("external_transaction_id").alias("_e_id"),
        strip_ws("counterparty").alias("counterparty"),
        "amount",
    )
    joined = results.join(lines, results["external_transaction_id"] == lines["_e_id"], "inner").where(
        F.col("counterparty").isNotNull() & (F.col("counterparty") != "")
    )
    top = (
        joined.groupBy("counterparty")
        .agg(F.count(F.lit(1)).alias("break_count"), F.sum("amount").cast(_DEC28).alias("total_amount"))
        .orderBy(F.col("break_count").desc(), F.col("counterparty").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("break_count").desc(), F.col("counterparty").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"), "counterparty", "break_count", "total_amount"
    )


def reference_status_mix(detail: DataFrame) -> DataFrame:
    return detail.groupBy("exception_code", "reference_status").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count_if(is_open()).alias("open_count"),
    )


def net_flow_difference_by_account_day(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Days where the ledger's net flow per account and currency differs from the statements'.

    Both sides are aggregated per (account, currency, day) before the full outer
    join, so only one row per day and side is shuffled for the comparison.
    """
    def net(df: DataFrame, date_col: str, name: str) -> DataFrame:
        return (
            df.select("account_id", "currency_code", F.col(date_col).alias("flow_date"),
                      signed_amount().alias("_signed"))
            .where(F.col("_signed").isNotNull())
            .groupBy("account_id", "currency_code", "flow_date")
            .agg(F.sum("_signed").cast(_DEC28).alias(name))
        )

    i = net(internal, "settlement_date", "internal_net")
    e = net(latest_statement_lines(external, "account_id", "currency_code", "direction", "value_date"), "value_date", "external_net")
    zero = F.lit(0).cast(_DEC28)
    keys = ["account_id", "currency_code", "flow_date"]
    both = i.join(e, [i[k].eqNullSafe(e[k]) for k in keys], "full_outer").select(
        *[F.coalesce(i[k], e[k]).alias(k) for k in keys],
        F.coalesce(i["internal_net"], zero).alias("internal_net"),
        F.coalesce(e["external_net"], zero).alias("external_net"),
    )
    return both.where(F.col("internal_net") != F.col("external_net")).withColumn(
        "difference", (F.col("internal_net") - F.col("external_net")).cast(_DEC28)
    )


# Coverage -----------------------------------------------------------------------


def normalize_references(internal: DataFrame, external: DataFrame) -> DataFrame:
    """The matching reference of every booking and statement line, beside the raw and supplied ones."""
    def side(df: DataFrame, name: str, id_col: str, raw_col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"),
            F.col(id_col).alias("transaction_id"),
            F.col(raw_col).alias("raw_reference"),
            F.col("matching_reference").alias("supplied_reference"),
            normalized_reference("matching_reference", raw_col).alias("normalized_reference"),
            reference_source("matching_reference", raw_col).alias("reference_source"),
        )

    return side(internal, "INTERNAL", "internal_transaction_id", "transaction_reference").unionByName(
        side(latest_statement_lines(external, "matching_reference"), "EXTERNAL", "external_transaction_id",
             "external_reference")
    )


def unreconciled_transactions(internal: DataFrame, external: DataFrame, results: DataFrame) -> DataFrame:
    """Bookings and statement lines that no stored result names yet."""
    r_i = results.select(F.col("internal_transaction_id").alias("_id")).where(F.col("_id").isNotNull())
    r_e = results.select(F.col("external_transaction_id").alias("_id")).where(F.col("_id").isNotNull())

    def side(df, name, id_col, date_col, covered):
        return df.join(covered, df[id_col] == covered["_id"], "left_anti").select(
            F.lit(name).alias("side"),
            F.col(id_col).alias("transaction_id"),
            "account_id", "currency_code", "amount",
            F.col(date_col).alias("transaction_date"),
            month_start(date_col).alias("transaction_month"),
        )

    return side(internal, "INTERNAL", "internal_transaction_id", "settlement_date", r_i).unionByName(
        side(latest_statement_lines(external, "account_id", "currency_code", "value_date"), "EXTERNAL",
             "external_transaction_id", "value_date", r_e)
    )


def multi_result_transactions(results: DataFrame) -> DataFrame:
    """Transactions named by two or more stored results."""
    sides = results.select(
        F.explode(
            F.array(
                F.struct(F.lit("INTERNAL").alias("side"), F.col("internal_transaction_id").alias("transaction_id")),
                F.struct(F.lit("EXTERNAL").alias("side"), F.col("external_transaction_id").alias("transaction_id")),
            )
        ).alias("s"),
        "reconciliation_result_id",
    ).select("s.*", "reconciliation_result_id").where(F.col("transaction_id").isNotNull())
    counts = sides.groupBy("side", "transaction_id").agg(F.count(F.lit(1)).alias("result_count"))
    multi = counts.where(F.col("result_count") > 1)
    return (
        sides.join(multi, ["side", "transaction_id"], "left_semi")
        .groupBy("side", "transaction_id")
        .agg(F.count(F.lit(1)).alias("result_count"),
             id_list(F.collect_list("reconciliation_result_id")).alias("result_ids"))
    )


def late_statement_lines(external: DataFrame, runs: DataFrame) -> DataFrame:
    """Statement lines loaded after the run covering their value date had taken place."""
    lines = latest_statement_lines(external, "account_id", "value_date").select(
        "external_transaction_id", "account_id", "value_date", "created_at"
    )
    with_run = assign_run(lines, "value_date", runs)
    loaded = F.to_date("created_at")
    return (
        with_run.where(F.col("reconciliation_run_id").isNotNull() & (loaded > F.col("run_date")))
        .select(
            "external_transaction_id", "account_id", "value_date", "reconciliation_run_id", "run_date",
            loaded.alias("loaded_date"),
            F.datediff(loaded, F.col("run_date")).alias("days_late"),
        )
    )


def runs_without_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    # Distinct first: few runs share all results, and a join would gather those of a run in one task.
    return runs.join(
        results.select("reconciliation_run_id").distinct(), "reconciliation_run_id", "left_anti"
    ).select("reconciliation_run_id", "run_date", "period_start_date", "period_end_date", "run_status")


def statement_source_timeliness(external: DataFrame, runs: DataFrame) -> DataFrame:
    """Per statement source and value month: lines, lines arriving after their run, and how late.

    A line's run is the one covering its value date (as for late lines); a
    line is late when it was loaded after that run's date. ``late_share_pct``
    is late lines over lines with a run, as a half-up percentage.
    """
    lines = latest_statement_lines(external, "statement_source", "value_date").select(
        "statement_source", "value_date", "created_at", "external_transaction_id")
    with_run = assign_run(lines, "value_date", runs)
    days_late = F.datediff(F.to_date("created_at"), F.col("run_date"))
    late = F.col("run_date").isNotNull() & (days_late > 0)
    return (
        with_run.groupBy("statement_source", month_start("value_date").alias("value_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("run_date").isNotNull()).alias("lines_with_run"),
            F.count_if(late).alias("late_count"),
            F.avg(F.when(late, days_late)).cast("double").alias("average_days_late"),
            F.max(F.when(late, days_late)).alias("max_days_late"),
        )
        .withColumn("late_share_pct", percent_2dp("late_count", "lines_with_run"))
    )


def break_age_by_fund(open_detail: DataFrame, threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    """Per fund and priority: open breaks, their mean and oldest age, and how many are aged."""
    return open_detail.groupBy("fund_code", "exception_priority").agg(
        F.count(F.lit(1)).alias("open_break_count"),
        F.avg("days_open").cast("double").alias("average_days_open"),
        F.max("days_open").alias("max_days_open"),
        F.count_if(F.col("days_open") > threshold).alias("aged_count"),
    )


def matched_value_by_currency(detail: DataFrame) -> DataFrame:
    """Per currency and reconciliation month: matched value against the value still in breaks.

    The currency is the ledger side's, else the statement side's; the value of
    a result is its ledger amount, else its statement amount. Amounts are
    never converted between currencies.
    """
    value = F.coalesce("internal_amount", "external_amount")
    zero = F.lit(0).cast(_DEC28)

    def total(pred):
        return F.coalesce(F.sum(F.when(pred, value)).cast(_DEC28), zero)

    matched = F.col("match_status") == "MATCHED"
    unmatched = F.col("match_status") == "UNMATCHED"
    other = ~F.coalesce(F.col("match_status").isin("MATCHED", "UNMATCHED"), F.lit(False))
    return detail.groupBy(
        F.coalesce("internal_currency", "external_currency").alias("currency"),
        month_start("period_end_date").alias("reconciliation_month"),
    ).agg(
        F.count_if(matched).alias("matched_count"),
        total(matched).alias("matched_value"),
        F.count_if(unmatched).alias("unmatched_count"),
        total(unmatched).alias("unmatched_value"),
        F.count_if(other).alias("exception_count"),
        total(other).alias("exception_value"),
    )
