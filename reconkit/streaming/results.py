"""Structured Streaming over stored results: live break-status counts.

A built-in stateful aggregation: the stream of results is joined to the static
exception types and counted per (priority, break status). The counts live in
Spark's state store under the checkpoint, so they survive a restart; after
each micro-batch the complete (small) count table is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reconkit.sources.schemas import SCHEMAS


def break_status_counts(results: DataFrame, types: DataFrame) -> DataFrame:
    known = types.select("exception_type_id", "exception_priority")
    return (
        results.join(known, "exception_type_id", "inner")
        .groupBy("exception_priority", "break_status")
        .agg(F.count(F.lit(1)).alias("result_count"))
    )


def streaming_break_status_counts(spark: SparkSession, source: str, types: DataFrame, table: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count results per priority and break status as result files land in ``source``."""
    reader = spark.readStream.schema(SCHEMAS["reconciliation_results"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = break_status_counts(reader.parquet(source), types)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    query.stop()
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], "exception_priority string, break_status string, result_count bigint")
