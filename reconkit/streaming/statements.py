"""Structured Streaming over statement lines: validated ingestion and daily totals.

Both jobs read Parquet statement files as they land in a folder, with the
declared schema, and process each micro-batch in ``foreachBatch``. Their
tables are merge-on-read logs: each micro-batch writes its own folder
(``batch_id=N``) with overwrite, so replaying a batch after a restart from the
checkpoint replaces exactly what it wrote before, never adding it twice. The
current table is derived from the log when read, which makes re-sent lines
replace their earlier versions without rewriting existing files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reconkit.functions.columns import any_rule_fails, failed_rules, signed_amount
from reconkit.sources.schemas import SCHEMAS, STATEMENT_SOURCES, TRANSACTION_TYPES
from reconkit.sources.tables import latest_statement_lines

STATEMENT_COLUMNS = SCHEMAS["external_transactions"].fieldNames()
_OPTIONAL = ("counterparty", "matching_reference")


def statement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["external_transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def line_rules(accounts: DataFrame, currencies: DataFrame) -> tuple[list[tuple[str, Column]], list]:
    """(rule name, violation predicate) for statement lines, plus the lookups the rules need."""
    rules = [(c, F.col(c).isNull()) for c in STATEMENT_COLUMNS if c not in _OPTIONAL]
    rules += [
        ("unknown_account", F.col("_known_account").isNull() & F.col("account_id").isNotNull()),
        ("unknown_currency", F.col("_known_currency").isNull() & F.col("currency_code").isNotNull()),
        ("direction", ~F.col("direction").isin("IN", "OUT")),
        ("transaction_type", ~F.col("transaction_type").isin(*TRANSACTION_TYPES)),
        ("statement_source", ~F.col("statement_source").isin(*STATEMENT_SOURCES)),
        ("amount", F.col("amount") < 0),
        ("external_reference", F.length("external_reference") > 100),
        ("matching_reference", F.length("matching_reference") > 100),
        ("statement_reference", F.length("statement_reference") > 100),
        ("counterparty", F.length("counterparty") > 255),
    ]
    lookups = [
        accounts.select(F.col("account_id").alias("_known_account")).distinct(),
        currencies.select(F.col("currency_code").alias("_known_currency")).distinct(),
    ]
    return rules, lookups


def check_lines(lines: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Statement lines with ``is_bad`` and ``failed_rules``, the array of rules each line breaks (empty when good).

    ``is_bad`` costs far less than the array, so select by it and only bad lines need their rules named.
    """
    rules, (acc, cur) = line_rules(accounts, currencies)
    df = (
        lines.join(acc, lines["account_id"] == acc["_known_account"], "left")
        .join(cur, F.col("currency_code") == cur["_known_currency"], "left")
    )
    return df.withColumns({"is_bad": any_rule_fails(rules), "failed_rules": failed_rules(rules)}).drop(
        "_known_account", "_known_currency")


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def read_log(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows of a per-batch log (optionally only batches before ``before_batch``); None when empty."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df


def ingest_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, currencies: DataFrame,
                 table_dir: str, quarantine_dir: str) -> None:
    """Validate one micro-batch: good lines to the statement log, bad lines to quarantine with their rules."""
    checked = check_lines(batch, accounts, currencies)
    good = checked.where(~F.col("is_bad")).select(*STATEMENT_COLUMNS)
    good.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))
    bad = checked.where("is_bad").select(
        *STATEMENT_COLUMNS, F.explode("failed_rules").alias("failed_rule")
    )
    bad.write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))


def current_statements(spark: SparkSession, table_dir: str) -> DataFrame:
    """The statement table: per line id, its governing good version (merge on read)."""
    log = read_log(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], SCHEMAS["external_transactions"])
    return latest_statement_lines(log.select(*STATEMENT_COLUMNS))


def ingest_statement_lines(spark: SparkSession, source: str, accounts: DataFrame, currencies: DataFrame,
                           out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream statement files from ``source`` into the statement table, quarantining bad lines.

    Processes everything available, then stops (a scheduled incremental run);
    rerun it to pick up new files. Returns the current statement table.
    """
    table_dir, quarantine_dir = f"{out_dir}/statement_lines", f"{out_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, accounts, currencies, table_dir, quarantine_dir)

    query = (
        statement_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    query.stop()
    return current_statements(spark, table_dir)


# Daily totals --------------------------------------------------------------------------------

_DAY_KEY = ["account_id", "currency_code", "value_date"]


def _deltas(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        *_DAY_KEY,
        F.lit(sign).cast("long").alias("line_delta"),
        (F.coalesce(signed_amount(), F.lit(0)) * F.lit(sign)).cast("decimal(28,2)").alias("amount_delta"),
    )


def totals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, versions_dir: str, deltas_dir: str) -> None:
    """Turn one micro-batch into +/- deltas of the daily totals.

    For each line id in the batch, the governing version before the batch and
    after it are compared; when the batch brings a new governing version, the
    old one is retracted (-1 line, minus its signed amount) and the new one
    added. Versions and deltas are written per batch (replay-safe).
    """
    batch_best = latest_statement_lines(batch.select(*STATEMENT_COLUMNS))
    batch_best.write.mode("overwrite").parquet(_batch_path(versions_dir, batch_id))
    batch_best = spark.read.parquet(_batch_path(versions_dir, batch_id))
    prior_log = read_log(spark, versions_dir, before_batch=batch_id)
    if prior_log is None:
        deltas = _deltas(batch_best, 1)
    else:
        ids = batch_best.select("external_transaction_id")
        prior = latest_statement_lines(
            prior_log.select(*STATEMENT_COLUMNS).join(ids, "external_transaction_id", "left_semi")
        ).withColumn("_from_batch", F.lit(False))
        both = prior.unionByName(batch_best.withColumn("_from_batch", F.lit(True)))
        winner = latest_statement_lines(both)
        new_wins = winner.where(F.col("_from_batch")).drop("_from_batch")
        retracted = prior.drop("_from_batch").join(
            new_wins.select("external_transaction_id"), "external_transaction_id", "left_semi")
        deltas = _deltas(new_wins, 1).unionByName(_deltas(retracted, -1))
    deltas.write.mode("overwrite").parquet(_batch_path(deltas_dir, batch_id))


def daily_totals(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """Current totals per account, currency and value date, summed from the delta log."""
    log = read_log(spark, deltas_dir)
    if log is None:
        return spark.createDataFrame(
            [], "account_id bigint, currency_code string, value_date date, line_count bigint, net_amount decimal(28,2)")
    return (
        log.groupBy(*_DAY_KEY)
        .agg(F.sum("line_delta").alias("line_count"), F.sum("amount_delta").cast("decimal(28,2)").alias("net_amount"))
        .where(F.col("line_count") != 0)
    )


def streaming_statement_daily_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-account daily statement totals current as lines stream in; returns the totals."""
    versions_dir, deltas_dir = f"{out_dir}/versions", f"{out_dir}/deltas"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        totals_batch(spark, batch, batch_id, versions_dir, deltas_dir)

    query = (
        statement_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    query.stop()
    return daily_totals(spark, deltas_dir)

