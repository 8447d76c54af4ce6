"""Approximate statistics for monitoring: quantiles, distinct counts and heavy hitters.

All are one-pass mergeable sketches that Spark aggregates partially on the map
side (Greenwald-Khanna quantile summaries for ``percentile_approx``,
HyperLogLog++ for ``approx_count_distinct``), so their state per group is
bounded whatever the group's size, and a hot group never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def grouped_quantiles(df: DataFrame, group: str, value: Column, quantiles: dict[str, float],
                      count_name: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group`` (NULL values skipped)."""
    qs = list(quantiles.values())
    out = (
        df.where(value.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias(count_name),
             F.percentile_approx(value, qs, accuracy).alias("_q"))
    )
    return out.select(group, count_name, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def distinct_by_group(df: DataFrame, groups: list[Column], value: str, count_name: str, distinct_name: str,
                      rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(value, rsd).alias(distinct_name),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their count and share.

    Counts are a partial aggregate (one row per key per task before the
    shuffle), so they are exact. The total is one global count, brought to
    the driver as a single number. Rows with a NULL key count in the total
    but are never reported.
    """
    total = df.count()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("estimated_break_count"))
    if total == 0:
        return counts.select(key, "estimated_break_count", F.lit(0.0).alias("estimated_share"))
    return (
        counts.where(F.col("estimated_break_count") >= F.lit(total * min_share))
        .select(key, "estimated_break_count",
                (F.col("estimated_break_count") / F.lit(total)).cast("double").alias("estimated_share"))
    )
