"""What breaks are worth, how long they have been open in business days, and their history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.functions.columns import DEFAULT_AGING_THRESHOLD_DAYS, as_date, is_closed
from reconkit.sources.tables import Tables


# Business days ------------------------------------------------------------------------


def business_days_left(calendar: DataFrame, as_of: str | dt.date) -> DataFrame:
    """For each currency and day of its calendar, the business days after that day up to ``as_of``.

    Holds every day from the one before the calendar's first to its last, so any
    date is one lookup away once it is clamped to ``first_day`` and ``last_day``.
    """
    day, open_ = F.col("calendar_date"), F.col("is_business_day")
    days = calendar.groupBy("currency_code", "calendar_date").agg(F.max(open_ & (day <= F.lit(as_date(as_of)))).cast("int").alias("_open"))
    spans = days.groupBy("currency_code").agg(F.date_sub(F.min(day), 1).alias("first_day"), F.max(day).alias("last_day"))
    every = spans.withColumn("calendar_date", F.explode(F.sequence("first_day", "last_day")))
    later = Window.partitionBy("currency_code").orderBy(day.desc()).rowsBetween(Window.unboundedPreceding, -1)
    return every.join(days, ["currency_code", "calendar_date"], "left").select(
        "currency_code", "calendar_date", "first_day", "last_day", F.coalesce(F.sum("_open").over(later), F.lit(0)).cast("int").alias("days_left"))


def business_day_aging(open_breaks: DataFrame, calendar: DataFrame, as_of: str | dt.date,
                       threshold: int = DEFAULT_AGING_THRESHOLD_DAYS) -> DataFrame:
    """Age of each open break in business days of its currency, and whether that exceeds ``threshold``.

    Two equality lookups replace a range join with the calendar: the span of the
    currency's calendar, then the days left after the opening date.
    """
    index = business_days_left(calendar, as_of).withColumnRenamed("currency_code", "currency")
    spans = index.select("currency", "first_day", "last_day").distinct()
    breaks = open_breaks.withColumn("currency", F.coalesce("internal_currency", "external_currency"))
    clamped = F.greatest(F.least("break_open_date", "last_day"), "first_day")
    placed = breaks.join(spans, "currency", "left").withColumn(
        "calendar_date", F.when(F.col("break_open_date").isNotNull() & F.col("first_day").isNotNull(), clamped))
    aged = placed.join(index.select("currency", "calendar_date", "days_left"), ["currency", "calendar_date"], "left")
    return aged.select("reconciliation_result_id", "exception_code", "exception_priority", "currency", "break_open_date", "days_open",
                       F.col("days_left").alias("business_days_open"),
                       F.coalesce(F.col("days_left") > threshold, F.lit(False)).alias("aged"))


# Exposure -----------------------------------------------------------------------------


def month_end_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month end with ``rates``: each currency's latest positive rate on or before that day.

    Each rate counts from its own month's end on, so a currency needs one
    candidate a month, and the last one found is carried forward.
    """
    usable = (F.col("usd_per_unit") > 0) & F.col("rate_date").isNotNull() & F.col("currency_code").isNotNull()
    latest = rates.where(usable).groupBy(
        "currency_code", F.greatest(F.last_day("rate_date"), F.last_day(F.lit(first))).alias("month_end")).agg(
        F.max_by("usd_per_unit", F.struct("rate_date", "fx_rate_id")).cast("double").alias("_rate"))
    months = F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    known = latest.select("currency_code").distinct().withColumn("_month", F.explode(months)).select(
        "currency_code", F.last_day("_month").alias("month_end"))
    so_far = Window.partitionBy("currency_code").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    carried = known.join(latest, ["currency_code", "month_end"], "left").withColumn("_rate", F.last("_rate", ignorenulls=True).over(so_far))
    return carried.where(F.col("_rate").isNotNull()).groupBy("month_end").agg(
        F.map_from_entries(F.collect_list(F.struct("currency_code", "_rate"))).alias("rates"))


def fund_exposure_by_month_end(detail: DataFrame, funds: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Value of each fund's open breaks at every month end, in the fund's base currency.

    A break's exposure is the absolute difference of its two sides, each
    converted at the latest rate known by then. A break with a present side that
    lacks an amount or a rate is counted as unvalued and adds nothing.
    """
    start, end = F.last_day(F.lit(first)), F.last_day(F.lit(last))
    opened = F.greatest(F.last_day("break_open_date"), start)
    # The last month end that a resolved break was open at is the one before its resolution.
    closed = F.least(F.coalesce(F.last_day(F.add_months("break_resolved_date", -1)), end), end)
    breaks = (
        detail.where(~F.col("break_status").eqNullSafe("NOT_APPLICABLE") & F.col("break_open_date").isNotNull() & F.col("fund_id").isNotNull())
        .select("fund_id", "internal_transaction_id", "external_transaction_id", "internal_currency", "external_currency",
                "internal_amount", "external_amount", opened.alias("_from"), closed.alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
    )
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH"))
    open_then = breaks.withColumn("_month", F.explode(months)).withColumn("month_end", F.last_day("_month"))
    priced = (
        open_then.join(funds.select("fund_id", "base_currency"), "fund_id", "left")
        .join(F.broadcast(month_end_rates(rates, first, last)), "month_end", "left")  # a row for each month end
    )

    def value(side: str):
        worth = F.col(f"{side}_amount").cast("double") * F.col("rates")[F.col(f"{side}_currency")] / F.col("rates")[F.col("base_currency")]
        return F.when(F.col(f"{side}_transaction_id").isNull(), F.lit(0.0)).otherwise(worth)

    exposure = F.abs(value("internal") - value("external"))
    return priced.withColumn("_exposure", exposure).groupBy("fund_id", "month_end", "base_currency").agg(
        F.count(F.lit(1)).alias("open_break_count"), F.count_if(F.col("_exposure").isNull()).alias("unvalued_count"),
        F.coalesce(F.sum("_exposure"), F.lit(0.0)).alias("exposure"),
    ).select("fund_id", "month_end", "base_currency", "open_break_count", "unvalued_count", "exposure")


# History ------------------------------------------------------------------------------


def break_audit_trail(t: Tables) -> DataFrame:
    """Every break's events in order: opened, each adjustment, closed."""
    breaks = t.reconciliation_results.where(~F.col("break_status").eqNullSafe("NOT_APPLICABLE"))
    codes = t.exception_types.select("exception_type_id", "exception_code")
    none = F.lit(None).cast("string")

    def events(rows: DataFrame, kind: str, place: int, date: str, detail: str, actor=none, reason=none, order=F.lit(None).cast("long")) -> DataFrame:
        return rows.select("reconciliation_result_id", F.lit(kind).alias("event_type"), F.col(date).alias("event_date"),
                           F.col(detail).alias("detail"), actor.alias("actor"), reason.alias("reason"),
                           F.lit(place).alias("_place"), order.alias("_order"))

    adjusted = t.manual_adjustments.join(breaks.select("reconciliation_result_id"), "reconciliation_result_id", "left_semi")
    trail = reduce(DataFrame.unionByName, [
        events(breaks.join(codes, "exception_type_id", "left"), "OPENED", 1, "break_open_date", "exception_code"),
        events(adjusted, "ADJUSTED", 2, "adjustment_date", "adjustment_type", F.col("adjusted_by"), F.col("adjustment_reason"),
               F.col("manual_adjustment_id")),
        events(breaks.where(is_closed()), "CLOSED", 3, "break_resolved_date", "break_status"),
    ])
    order = Window.partitionBy("reconciliation_result_id").orderBy(F.col("event_date").asc_nulls_last(), "_place", "_order")
    return trail.select(
        "reconciliation_result_id", F.row_number().over(order).alias("event_number"), "event_type", "event_date", "detail", "actor", "reason",
        F.datediff("event_date", F.lag("event_date").over(order)).alias("days_since_previous"))
