"""Dashboard computations: headline counts, facets, default filters and chart series.

They read the open-break and aged-exception rows (or the same rows read back
from CSV extracts) and never the transaction tables, so they run on the narrow
result outline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import strip_ws

# Priority labels counted as high priority once upper-cased, with underscores as spaces.
HIGH_PRIORITY_LABELS = ("HIGH", "CRITICAL", "URGENT", "P1", "HIGH PRIORITY")

OPEN_FACETS = ("exception_code", "exception_priority", "break_status")
AGED_FACETS = ("aging_bucket", "exception_priority")


def high_priority_predicate(df: DataFrame):
    """True for a high-priority label; None when the frame has no priority column."""
    if "exception_priority" not in df.columns:
        return None
    label = strip_ws(F.translate(F.upper(F.col("exception_priority")), "_", " "))
    return label.isin(*HIGH_PRIORITY_LABELS)


def open_reference_mismatch_predicate(df: DataFrame):
    if "exception_code" not in df.columns:
        return None
    return strip_ws(F.upper(F.col("exception_code"))) == "REFERENCE_MISMATCH"


def kpi_summary(open_rows: DataFrame, aged_rows: DataFrame, matched_rows: DataFrame) -> DataFrame:
    """One row of the five headline counts, taken before any facet filter.

    The three inputs are tagged and unioned, then counted by one global
    aggregate (partial per task), so no join is needed.
    """
    def tagged(df: DataFrame, tag: str, high, ref_mismatch) -> DataFrame:
        return df.select(
            F.lit(tag).alias("_src"),
            (high if high is not None else F.lit(False)).alias("_high"),
            (ref_mismatch if ref_mismatch is not None else F.lit(False)).alias("_ref"),
        )

    rows = (
        tagged(open_rows, "open", high_priority_predicate(open_rows), open_reference_mismatch_predicate(open_rows))
        .unionByName(tagged(aged_rows, "aged", None, None))
        .unionByName(tagged(matched_rows, "matched", None, None))
    )
    is_open_row = F.col("_src") == "open"
    return rows.agg(
        F.count_if(is_open_row).alias("open_breaks"),
        F.count_if(F.col("_src") == "aged").alias("aged_exceptions"),
        F.count_if(is_open_row & F.coalesce(F.col("_high"), F.lit(False))).alias("high_priority_open"),
        F.count_if(is_open_row & F.coalesce(F.col("_ref"), F.lit(False))).alias("open_reference_mismatches"),
        F.count_if(F.col("_src") == "matched").alias("matched_transactions"),
    )


def facet_values(sources: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Distinct stripped, non-blank values of each facet of each source."""
    parts = []
    for source, (df, facets) in sources.items():
        for facet in facets:
            if facet not in df.columns:
                continue
            v = strip_ws(F.col(facet).cast("string"))
            parts.append(
                df.select(F.lit(source).alias("source"), F.lit(facet).alias("facet"), v.alias("value"))
                .where(F.col("value").isNotNull() & (F.col("value") != ""))
            )
    return reduce(DataFrame.unionByName, parts).distinct()


def facet_filter(df: DataFrame, selections: dict[str, list[str] | None]) -> DataFrame:
    """Keep rows whose stripped facet values are all selected.

    ``None`` selects every value present, which still drops NULL and blank
    rows. An empty list selects nothing. A facet the frame lacks filters nothing.
    """
    out = df
    for facet, chosen in selections.items():
        if facet not in df.columns:
            continue
        v = strip_ws(F.col(facet).cast("string"))
        if chosen is None:
            out = out.where(v.isNotNull() & (v != ""))
        elif not chosen:
            out = out.limit(0)
        else:
            out = out.where(v.isin(*chosen))
    return out


def facet_filter_defaults(open_rows: DataFrame, aged_rows: DataFrame) -> DataFrame:
    """The rows the dashboard shows under its default (select-all) facet selections."""
    cols = ("exception_code", "exception_priority", "break_status", "aging_bucket")

    def shape(df: DataFrame, source: str, facets: tuple[str, ...]) -> DataFrame:
        kept = facet_filter(df, {f: None for f in facets})
        return kept.select(
            F.lit(source).alias("source"),
            "reconciliation_result_id",
            *[(strip_ws(F.col(c)) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols],
        )

    return shape(open_rows, "open_breaks", OPEN_FACETS).unionByName(
        shape(aged_rows, "aged_exceptions", AGED_FACETS)
    )


def count_by(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per stripped value of ``column`` (NULL as UNKNOWN), largest first."""
    key = F.coalesce(strip_ws(F.col(column)), F.lit("UNKNOWN")).alias(column)
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), column)
    )


def open_breaks_by_type(filtered_open: DataFrame) -> DataFrame:
    return count_by(filtered_open, "exception_code", "break_count")


def aged_by_bucket(filtered_aged: DataFrame) -> DataFrame:
    return count_by(filtered_aged, "aging_bucket", "exception_count")


def result_mix_by_month(monthly: DataFrame) -> DataFrame:
    """Monthly summary as chart series: month label and the four status counts."""
    month = F.date_format(F.col("reconciliation_month").cast("string").try_cast("date"), "yyyy-MM")
    series = {"matched": "matched_count", "unmatched": "unmatched_count",
              "mismatch": "mismatch_count", "duplicate": "duplicate_count"}
    cols = [month.alias("month")] + [
        F.col(src).cast("long").alias(name) for name, src in series.items() if src in monthly.columns
    ]
    return monthly.select(*cols).where(F.col("month").isNotNull()).orderBy("month")
