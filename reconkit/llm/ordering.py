"""Taking rows in a global order until a budget is used up, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconkit.llm.staging import staged


def take_in_order(df: DataFrame, order: list[str], amount: str, budget: int) -> DataFrame:
    """``df`` with ``amount`` cut to what still fits when rows come in ``order``; later rows get 0.

    ``order`` must tell all rows apart that have an amount. Rows are
    range-sorted into slices; only the slice in which the budget ends needs a
    running total, and only one number per slice reaches the driver.
    """
    line = staged(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "queue")
    left, cut = budget, None
    for part, total in sorted(line.groupBy("_slice").agg(F.sum(amount)).collect()):
        if total > left:
            cut = part
            break
        left -= total
    if cut is None:
        return line.drop("_slice")
    before = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(left) - F.coalesce(F.sum(amount).over(before), F.lit(0))
    last = line.where(F.col("_slice") == cut).withColumn(amount, F.greatest(F.lit(0), F.least(F.col(amount), room)))
    rest = line.where(F.col("_slice") > cut).withColumn(amount, F.lit(0).cast("long"))
    return line.where(F.col("_slice") < cut).unionByName(last).unionByName(rest).drop("_slice")
