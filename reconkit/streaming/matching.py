"""Streaming reconciliation: match statement lines against the ledger as they arrive.

Per micro-batch (``foreachBatch``):

1. The pool is the newly arrived lines plus the lines still pending from
   earlier batches (one governing version per line id). Lines whose id was
   already emitted are not matched again.
2. Ledger candidates are the bookings not yet paired that share a pass key
   with a pooled line: (account, reference) for the first four passes, or
   (account, amount, currency, type, date) for the reference pass. Every pass
   key contains the account, so this semi-join loses no possible pair, and
   it keeps the candidate set proportional to the batch, not to the ledger.
3. The rule hierarchy of :mod:`reconkit.operators.matching` runs over pool and
   candidates. Pairs (and duplicate links) are emitted at once.
4. Lines left unpaired stay pending until the run covering their value date
   has taken place (its run date is before the newest load date seen in the
   batch); then they are emitted as UNMATCHED_EXTERNAL breaks of that run.

Every table is a per-batch log written with overwrite (``batch_id=N``), so a
batch replayed after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.operators.matching import external_sides, internal_sides, reconcile
from reconkit.operators.runs import assign_run
from reconkit.session import materialised
from reconkit.sources.tables import latest_statement_lines
from reconkit.streaming.statements import STATEMENT_COLUMNS, read_log, statement_stream

EMITTED_COLUMNS = [
    "batch_id", "reconciliation_run_id", "internal_transaction_id", "external_transaction_id", "exception_code",
    "match_status", "break_status", "break_open_date", "amount_difference", "date_difference_days",
]


def _log_ids(spark: SparkSession, folder: str, column: str, before: int) -> DataFrame | None:
    """Ids in ``column`` of earlier batches, for a merge join: stored ids are compact, but a broadcast of them isn't."""
    log = read_log(spark, folder, before_batch=before)
    return None if log is None else log.select(F.col(column).alias("_id")).where(F.col("_id").isNotNull()).hint("merge")


def ledger_candidates(ledger: DataFrame, pool: DataFrame) -> DataFrame:
    """Ledger rows sharing a pass key with some pooled line."""
    i_sides = internal_sides(ledger)
    e_sides = external_sides(pool, deduplicate_versions=False)
    by_ref = e_sides.select("account_id", "ref").distinct().hint("merge")
    by_amount = e_sides.select("account_id", "amount", "currency", "ttype", "tdate").distinct().hint("merge")
    ids = (
        i_sides.join(by_ref, ["account_id", "ref"], "left_semi").select("id")
        .unionByName(i_sides.join(by_amount, ["account_id", "amount", "currency", "ttype", "tdate"],
                                  "left_semi").select("id"))
        .distinct().hint("merge")
    )
    return ledger.join(ids, ledger["internal_transaction_id"] == ids["id"], "left_semi")


def match_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger: DataFrame, runs: DataFrame,
                out_dir: str) -> None:
    pending_dir, emitted_dir = f"{out_dir}/pending", f"{out_dir}/emitted"
    pool = batch.select(*STATEMENT_COLUMNS)
    pending = read_log(spark, pending_dir)
    if pending is not None:
        earlier = pending.where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        if last is not None:
            pool = pool.unionByName(earlier.where(F.col("batch_id") == last).select(*STATEMENT_COLUMNS))
    done_lines = _log_ids(spark, emitted_dir, "external_transaction_id", batch_id)
    done_ledger = _log_ids(spark, emitted_dir, "internal_transaction_id", batch_id)
    if done_lines is not None:
        pool = pool.join(done_lines, pool["external_transaction_id"] == done_lines["_id"], "left_anti")
    open_ledger = ledger
    if done_ledger is not None:
        open_ledger = ledger.join(done_ledger, ledger["internal_transaction_id"] == done_ledger["_id"], "left_anti")
    pool = materialised(pool)
    candidates = materialised(ledger_candidates(open_ledger, pool))
    results = materialised(reconcile(candidates, pool, runs).where(F.col("external_transaction_id").isNotNull()))
    pairs = results.where(F.col("internal_transaction_id").isNotNull())
    now = batch.agg(F.max(F.to_date("created_at"))).first()[0]
    unpaired = results.where(F.col("internal_transaction_id").isNull())
    lines = latest_statement_lines(pool).select("external_transaction_id", "value_date")
    unpaired = unpaired.join(
        assign_run(lines, "value_date", runs).select(
            F.col("external_transaction_id").alias("_e"), F.col("run_date").alias("_run_date")).hint("merge"),
        F.col("external_transaction_id") == F.col("_e"), "left",
    )
    aged = F.col("_run_date").isNotNull() & (F.col("_run_date") < F.lit(now))
    emitted = pairs.unionByName(unpaired.where(aged).drop("_e", "_run_date")).withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    emitted.select(*EMITTED_COLUMNS).drop("batch_id").write.mode("overwrite").parquet(
        f"{emitted_dir}/batch_id={batch_id}")
    still = unpaired.where(~aged).select(F.col("external_transaction_id").alias("_id")).hint("merge")
    pool.join(still, pool["external_transaction_id"] == still["_id"], "left_semi").write.mode("overwrite").parquet(
        f"{pending_dir}/batch_id={batch_id}")


def stream_statement_matching(spark: SparkSession, source: str, ledger: DataFrame, runs: DataFrame,
                              out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming matcher over all available statement files; return every emitted result."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        match_batch(spark, batch, batch_id, ledger, runs, out_dir)

    query = (
        statement_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    query.stop()
    emitted = read_log(spark, f"{out_dir}/emitted")
    if emitted is None:
        return spark.createDataFrame([], "batch_id int")
    return emitted.select(*EMITTED_COLUMNS)
